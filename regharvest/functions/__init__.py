"""Column-level building blocks: the page parser, element selectors, the page layout and text
rules."""
