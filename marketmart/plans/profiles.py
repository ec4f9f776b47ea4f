"""Checks of the company profiles' attributes: spellings that differ, and rules that nearly hold."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions import safe_divide
from marketmart.operators import linked_groups
from marketmart.plans.inputs import Inputs
from marketmart.store import TableStore, materialize

ATTRIBUTES = ["sector", "industry", "exchange", "city", "state", "country"]
TOLERATED = 0.05


def one_edit_links(forms: DataFrame) -> DataFrame:
    """Links a, b between texts of the column form that differ by at most one character.

    Two texts that differ in one place are equal without it, and a text that lacks a character
    equals the other without it. So each text is listed without each of its characters, and equal
    entries meet. They are linked through one of them instead of all pairs, which joins the same
    groups.
    """
    places = F.filter(F.sequence(F.lit(0), F.char_length("form")), lambda i: i > 0)
    without = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.left("form", i - 1), F.substring("form", i + 1, F.char_length("form"))).alias("rest")))
    shorter = forms.select("form", F.inline(without))
    replaced = shorter.groupBy("rest", "place").agg(F.min("form").alias("a")).join(shorter, ["rest", "place"]).select("a", F.col("form").alias("b"))
    inserted = shorter.join(forms.select(F.col("form").alias("a")), F.col("rest") == F.col("a")).select("a", F.col("form").alias("b"))
    return replaced.union(inserted)


def build_similar_industry_names(companies: DataFrame) -> DataFrame:
    """Every industry text with the main spelling of its group and the companies of both.

    Texts are compared by their letters and digits in lower case. Those that differ by at most one
    character are alike, and chains of alike texts form a group.
    """
    form = F.regexp_replace(F.lower("industry"), r"[^\p{L}\p{Nd}]", "")
    names = companies.filter("industry IS NOT NULL").groupBy("industry").agg(F.count("*").alias("companies")).withColumn("form", form)
    names = materialize(names)
    forms = names.select("form").distinct()
    groups = linked_groups(one_edit_links(forms).union(forms.select("form", "form")))
    grouped = names.join(groups, names.form == groups.node)
    # The most companies come first, and of equal counts the smallest text.
    main = grouped.groupBy("group").agg(
        F.min(F.struct((-F.col("companies")).alias("rank"), "industry")).alias("_main"), F.sum("companies").alias("group_companies")
    )
    return grouped.join(main, "group").select("industry", "companies", F.col("_main.industry").alias("main_industry"), "group_companies")


def _rules(companies: DataFrame, rules) -> DataFrame:
    """One row per company and rule: the values of the determinant and of the dependent.

    Companies that lack one of them are left out.
    """
    sides = [
        F.when(
            ~F.greatest(*[F.col(c).isNull() for c in (*left, right)]),
            F.struct(F.lit(", ".join(left)).alias("determinant"), F.lit(right).alias("dependent"), F.array(*left).alias("given"), F.col(right).alias("value")),
        )
        for left, right in rules
    ]
    return companies.select("symbol", F.explode(F.array_compact(F.array(*sides))).alias("_rule")).select("symbol", "_rule.*")


def all_rules() -> list[tuple[tuple[str, ...], str]]:
    """Every one or two attributes with every other attribute that they may determine."""
    lefts = [*combinations(ATTRIBUTES, 1), *combinations(ATTRIBUTES, 2)]
    return [(left, right) for left in lefts for right in ATTRIBUTES if right not in left]


def build_profile_dependencies(companies: DataFrame, tolerated: float = TOLERATED) -> DataFrame:
    """Per rule, how many companies would have to go for it to hold without exception.

    A rule says that companies with equal values of the determinant have one value of the dependent.
    Companies that share their determinant's values with no other prove nothing and aren't counted.
    A rule holds if at most ``tolerated`` of the companies break it, and is minimal if no part of its
    determinant is enough. Every rule has a row.
    """
    counts = _rules(companies, all_rules()).groupBy("determinant", "dependent", "given", "value").agg(F.count("*").alias("n"))
    groups = counts.groupBy("determinant", "dependent", "given").agg(F.sum("n").alias("n"), F.max("n").alias("most")).filter("n > 1")
    tested = groups.groupBy("determinant", "dependent").agg(F.sum("n").alias("tested"), F.sum(F.col("n") - F.col("most")).alias("broken"))
    names = companies.sparkSession.createDataFrame([(", ".join(left), right) for left, right in all_rules()], "determinant string, dependent string")
    rules = names.join(tested, ["determinant", "dependent"], "left").select(
        "determinant", "dependent", *[F.coalesce(a, F.lit(0)).cast("long").alias(b) for a, b in (("tested", "tested_companies"), ("broken", "violations"))]
    )
    rules = rules.withColumn("violation_share", safe_divide(F.col("violations").cast("double"), F.col("tested_companies").cast("double")))
    rules = rules.withColumn("holds", F.coalesce(F.col("violation_share") <= tolerated, F.lit(False)))
    # The rules with one determinant that hold, per dependent: a handful of names.
    held = F.collect_set(F.when(F.col("holds") & ~F.col("determinant").contains(","), F.col("determinant")))
    part = F.array_intersect(F.split("determinant", ", "), held.over(Window.partitionBy("dependent")))
    return rules.withColumn("minimal", F.col("holds") & (~F.col("determinant").contains(",") | (F.size(part) == 0)))


def build_rule_breakers(companies: DataFrame, rules: list[tuple[tuple[str, ...], str]]) -> DataFrame:
    """The companies that break each of ``rules``, with their value and the usual one.

    The usual value is that of most companies with the same determinant, on a tie the smallest.
    """
    if not rules:
        rules, companies = all_rules()[:1], companies.limit(0)
    given = ["determinant", "dependent", "given"]
    sides = _rules(companies, rules)
    counts = sides.groupBy(*given, "value").agg((-F.count("*")).alias("rank"))
    usual = counts.groupBy(*given).agg(F.min(F.struct("rank", "value")).alias("_usual")).select(*given, F.col("_usual.value").alias("usual_value"))
    return sides.join(usual, given).filter("value <> usual_value").select("symbol", *given, "value", "usual_value")


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def similar_industry_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry texts grouped by spelling, so that one industry isn't counted as several."""
    return build_similar_industry_names(Inputs(spark, source_dir).companies)


def profile_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which attributes nearly determine others; the companies that break the rules are stored."""
    companies = Inputs(spark, source_dir).companies.select("symbol", *ATTRIBUTES)
    store = TableStore.for_job(spark, "profile_dependencies")
    rules = store.write(build_profile_dependencies(companies), "profile_dependencies")
    minimal = {(row.determinant, row.dependent) for row in rules.filter("minimal").collect()}
    store.write(build_rule_breakers(companies, [rule for rule in all_rules() if (", ".join(rule[0]), rule[1]) in minimal]), "rule_breakers")
    return rules
