"""DataFrame-in, DataFrame-out steps: pages, sections, listings, visits, ledgers, hosts and the
store."""
