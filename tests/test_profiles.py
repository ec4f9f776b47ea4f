"""Industry spellings and attribute rules against searches through all companies (made up for the test)."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from marketmart.operators import linked_groups
from marketmart.plans.inputs import Inputs
from marketmart.plans.profiles import ATTRIBUTES, build_profile_dependencies, build_rule_breakers, build_similar_industry_names
from tests.rows import profiles


def alike(a, b):
    """Equal after at most one insertion, deletion or replacement."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(a) == len(b) and a[start + 1 :] == b[start + 1 :]) or (len(a) + 1 == len(b) and a[start:] == b[start + 1 :])


def expected_names(industries):
    counts = Counter(name for name in industries if name is not None)
    form = {name: "".join(c for c in name.lower() if c.isalpha() or c.isdigit()) for name in counts}
    group = {name: {name} for name in counts}
    for a, b in combinations(counts, 2):
        if alike(form[a], form[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    main = lambda names: min(names, key=lambda name: (-counts[name], name))
    return sorted((name, n, main(group[name]), sum(counts[x] for x in group[name])) for name, n in counts.items())


def test_names_that_differ_in_one_letter_are_one_industry(spark):
    names = ["Banks - Regional", "banks regional", "Bank - Regional", "Bank - Regionel", "Banks – Regional", "Steel", "Stel", "Stall", "Stell"]
    names += ["Café - Bars", "Cafe Bars", "Caf Bars", "", "-", "A", "B", "ab", "ba", "xyz", "x𝒳z", None, "Oil", "Gas"]
    draw = random.Random(6)
    companies = profiles(spark, [{"symbol": f"S{i}", "industry": draw.choice(names)} for i in range(150)])
    found = build_similar_industry_names(companies)
    assert sorted(map(tuple, found.collect())) == expected_names([row.industry for row in companies.collect()])


def test_industry_names_of_the_tables(spark, medium_dir):
    companies = Inputs(spark, medium_dir).companies
    found = sorted(map(tuple, build_similar_industry_names(companies).collect()))
    assert found == expected_names([row.industry for row in companies.collect()])
    assert any(name != main for name, _, main, _ in found)


def test_long_chains_are_one_group(spark):
    draw = random.Random(1)
    order = draw.sample(range(100), 100)
    links = [(order[i], order[i + 1]) for i in range(99) if i != 40] + [(5, 5), (None, 3), (200, 200)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {node: min(part) for part in (order[:41], order[41:]) for node in part} | {200: 200}
    assert found == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_rules_equal_a_count_over_all_companies(spark, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(200):
        row = {"sector": draw.choice("ABC"), "exchange": draw.choice("NQ"), "city": draw.choice("uvwxyz"), "country": "one"}
        row |= {"industry": row["sector"] + draw.choice("12"), "state": row["city"].upper()}
        if draw.random() < 0.1:
            row[draw.choice(ATTRIBUTES)] = draw.choice([None, "odd"])
        rows.append({"symbol": f"S{i:03d}"} | row)
    rows += [{"symbol": "ALONE", "sector": "only here", "industry": "only here"}]
    companies = profiles(spark, rows)
    table = build_profile_dependencies(companies)
    found = {(row.determinant, row.dependent): row for row in table.collect()}
    assert len(found) == 90
    share, groups = {}, {}
    for size in (1, 2):
        for left in combinations(ATTRIBUTES, size):
            for right in set(ATTRIBUTES) - set(left):
                values = defaultdict(Counter)
                for row in rows:
                    if all(row.get(c) is not None for c in (*left, right)):
                        values[tuple(row[c] for c in left)][row[right]] += 1
                values = {k: v for k, v in values.items() if v.total() > 1}
                tested = sum(v.total() for v in values.values())
                broken = tested - sum(max(v.values()) for v in values.values())
                row = found[", ".join(left), right]
                share[left, right] = broken / tested
                groups[left, right] = broken
                holds = broken / tested <= 0.05
                parts = size == 2 and any(share[(c,), right] <= 0.05 for c in left)
                assert (row.tested_companies, row.violations, row.holds, row.minimal) == (tested, broken, holds, holds and not parts)
    rule = (("industry",), "sector")
    breakers = build_rule_breakers(companies, [rule]).collect()
    assert len(breakers) == groups[rule] > 0 and all(row.value != row.usual_value for row in breakers)
    assert build_rule_breakers(companies, []).isEmpty()


def test_rules_without_companies(spark):
    rows = build_profile_dependencies(profiles(spark, [])).collect()
    assert {(row.tested_companies, row.violation_share, row.holds, row.minimal) for row in rows} == {(0, None, False, False)} and len(rows) == 90
