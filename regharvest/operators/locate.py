"""Find where record fields stand on pages, by searching for values that the store already knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regharvest.functions.selectors import at, exact, nodes_col, tag
from regharvest.functions.text import is_blank
from regharvest.operators.copies import drop_copies
from regharvest.operators.extract import Field
from regharvest.operators.pages import parse_pages
from regharvest.operators.sections import let

RULE = ["tab", "class_name", "child_no"]


def text_paths(schema: StructType, above: str = "") -> list[str]:
    """Dotted paths of all texts outside arrays."""
    paths = []
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            paths += text_paths(field.dataType, f"{above}{field.name}.")
        elif isinstance(field.dataType, StringType):
            paths.append(above + field.name)
    return paths


def first_children() -> Column:
    """What each rule picks on a page: for every class attribute and number n, the first ``div`` that is the n-th child ``div`` of a ``div``
    with that class."""
    inner = F.filter(nodes_col(), lambda n: (n["tag"] == "div") & (at(n["parent"])["tag"] == "div") & (at(n["parent"])["cls"] != ""))
    picks = F.transform(
        inner,
        lambda n: F.struct(at(n["parent"])["cls"].alias("class_name"), n["sib"].alias("child_no"), n["no"].alias("no"), n["text"].alias("text")),
    )

    def is_first(ordered):
        def test(pick, i):
            before = F.get(ordered, i - 1)
            return (i == 0) | (pick["class_name"] != before["class_name"]) | (pick["child_no"] != before["child_no"])

        return F.filter(ordered, test)

    return let(F.array_sort(picks), is_first)


def locate_fields(captures: DataFrame, store: DataFrame) -> DataFrame:
    """Rules that read a field's known value on some page of its company: on how many pages the rule picks an element while the value is
    known (``pages``), and on how many it reads exactly that value (``matches``).

    Each page's rules are counted for all fields at once before anything is grouped, so the shuffle holds one row per task and rule.
    """
    fields = [p for p in text_paths(store.schema) if p != "company_id"]
    known = store.select(
        F.col("company_id").alias("request_key"), F.struct(*[F.when(~is_blank(F.col(f)), F.col(f)).alias(f"f{i}") for i, f in enumerate(fields)]).alias("known")
    )
    # A listing's pages belong to no company.
    pages = drop_copies(captures.where("tab <> 'listing'"), "capture_id")
    rules = parse_pages(pages, carry=("request_key", "tab")).select("request_key", "tab", first_children().alias("rules"))
    read = rules.join(known, "request_key").select("tab", "known", F.inline("rules"))
    counts = [
        count
        for i in range(len(fields))
        for count in (
            F.count(f"known.f{i}").alias(f"pages{i}"),
            F.count_if(F.col("text") == F.col(f"known.f{i}")).alias(f"matches{i}"),
        )
    ]
    per_field = [
        F.struct(F.lit(f).alias("field"), F.col(f"pages{i}").alias("pages"), F.col(f"matches{i}").alias("matches")) for i, f in enumerate(fields)
    ]
    found = read.groupBy(*RULE).agg(*counts).select(*RULE, F.inline(F.array(*per_field)))
    return found.where("matches > 0").select("field", *RULE, "pages", "matches")


def best_rules(found: DataFrame) -> DataFrame:
    """Per field, the rule with the most matches; of equal ones, that which reads anything else least often."""
    rank = F.struct(-F.col("matches"), F.col("pages"), *RULE)
    return found.groupBy("field").agg(F.min_by(F.struct(*RULE), rank).alias("rule")).select("field", "rule.*")


def selector_spec(best: DataFrame, tab: str) -> dict[str, Field]:
    """The rules of one tab as a spec for ``extract_fields``; there is one rule per record field at most."""
    return {
        r["field"]: Field(tag("div", r["child_no"]), parents=(exact(r["class_name"]),), value="text") for r in best.where(F.col("tab") == tab).collect()
    }
