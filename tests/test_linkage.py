"""Claims whose ids were taken away find them again."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxkit.plans import linkage
from rxkit.sources import load_table

NAME = "nppes_provider_last_org_name"


def test_blanked_ids_are_found_again(spark, sf01):
    """A tenth of the ids is blanked; half of these rows also get a wrong letter in the last name."""
    claims = load_table(spark, sf01, "presc_drug").withColumn("row", F.monotonically_increasing_id())
    draw = F.pmod(F.xxhash64("row"), F.lit(1000))
    at = F.pmod(F.xxhash64("row", F.lit(1)), F.length(NAME)).cast("int") + 1
    typo = F.overlay(NAME, F.when(F.substring(NAME, at, F.lit(1)) == "X", "Y").otherwise("X"), at)
    hit = (draw < 100) & F.col("npi").isNotNull()
    changed = claims.select(
        *[c for c in claims.columns if c not in ("npi", NAME, "drug_name")],
        F.when(~hit, F.col("npi")).alias("npi"),
        F.when(hit & (draw < 50), typo).otherwise(F.col(NAME)).alias(NAME),
        F.when(hit, F.concat_ws("|", F.lit("was"), "npi")).alias("drug_name"),  # tells the answer
    )
    linked = linkage.link_claims_without_npi(changed, load_table(spark, sf01, "presc_registry"))
    rows = linked.where("drug_name IS NOT NULL").select("drug_name", "linked_npi", "probability").collect()
    found = [r for r in rows if r.linked_npi is not None]
    right = sum(r.drug_name == f"was|{r.linked_npi}" for r in found)
    assert len(rows) > 1500
    assert len(found) >= 0.95 * len(rows)
    assert right >= 0.98 * len(found)
    assert all(0 <= r.probability <= 1 for r in rows if r.probability is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_stays_and_copies_case_and_spaces_change_nothing(spark, data_root, folder):
    claims, registry = (load_table(spark, f"{data_root}/{folder}", t) for t in ("presc_drug", "presc_registry"))

    def links(rows):
        return Counter(tuple(r) for r in linkage.link_claims_without_npi(rows, registry).select("drug_name", "linked_npi", "probability").collect())

    once = links(claims)
    assert once.total() == claims.where("npi IS NULL").count()
    assert all(npi is None or probability >= 0.9 for _, npi, probability in once)
    shouted = claims.withColumns({NAME: F.concat(F.lit(" "), F.lower(NAME)), "nppes_provider_city": F.lower("nppes_provider_city")})
    assert links(claims.union(shouted)) == once + once


def test_weights_tell_matches_from_chance():
    rng = np.random.default_rng(4)
    true = rng.random((400, 4)) < 0.95
    false = rng.random((4000, 4)) < [0.05, 0.2, 0.02, 0.5]
    patterns, counts = np.unique(np.vstack([true, false]).astype(int), axis=0, return_counts=True)
    weights, start = linkage.match_weights(patterns, counts.astype(float))
    assert abs(1 / (1 + np.exp(-start)) - 400 / 4400) < 0.02
    gains = weights[:, 1] - weights[:, 0]
    assert gains.argmax() == 2 and gains.argmin() == 3
    assert np.isfinite(linkage.match_weights(np.zeros((0, 4), int), np.zeros(0))[1])


def edits(word):
    """All texts one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in "ABC" for k in (0, 1)} - {word}


def test_figures_of_blocks_equal_those_of_all_pairs(spark, monkeypatch, capsys):
    """Invented holders with short names, so that many meet under several keys and differ by one letter."""
    monkeypatch.setattr(linkage, "PAIRS_AT_ONCE", 64)
    random = np.random.default_rng(8)

    def some(values):
        return None if random.random() < 0.1 else str(random.choice(values))

    def holder():
        last = None if random.random() < 0.05 else "".join(random.choice([*"ABC"], random.integers(0, 5)))
        return last, some(["A", "B"]), some(["X", "Y"]), some(["TX", "CA"]), some(["S", "T"]), int(random.integers(1, 4))

    holders, known = sorted({holder() for _ in range(80)}, key=str), [(int(n), holder()) for n in random.integers(1, 90, 200)]
    record = "struct<last string, first string, city string, state string, specialty string, years int>"
    links = linkage.link_holders(
        spark.createDataFrame([(h,) for h in holders], f"holder {record}"),
        spark.createDataFrame(known, f"npi long, known {record}").distinct(),
    )
    links.explain()
    assert "block" not in "".join(line for line in capsys.readouterr().out.splitlines() if "Join" in line)  # pairs aren't listed

    def keys(h):
        last, first, state = h[0], h[1], h[3]
        half = len(last or "") // 2
        return set() if last is None else {("=", last, first or "")} | (set() if state is None else {("<", state, last[:half]), (">", state, last[half:])})

    def levels(a, b):
        same = [-1 if x is None or y is None else int(x == y) for x, y in zip(a, b, strict=True)]
        same[1] = int(a[1] == b[1])
        return (2 if same[0] == 0 and b[0] in edits(a[0]) else same[0], *same[1:])

    pairs = pd.DataFrame(sorted({(i, n, *levels(h, k)) for i, h in enumerate(holders) for n, k in known if keys(h) & keys(k)}))
    weights, start = linkage.match_weights(pairs.iloc[:, 2:].to_numpy(), np.ones(len(pairs)))
    gains = np.hstack([weights, np.zeros((6, 1))])  # the last place is that of missing fields
    pairs["odds"] = np.exp(start + gains[np.arange(6), pairs.iloc[:, 2:8].to_numpy()].sum(axis=1))
    odds = pairs.groupby([0, 1])["odds"].max().groupby(level=0)
    expected = (odds.max() / (1 + odds.sum())).to_dict()
    found = {holders.index(tuple(r.holder)): r for r in links.collect()}
    assert found.keys() == expected.keys() and len(found) > 60
    for i, row in found.items():
        assert row.probability == pytest.approx(expected[i])
        assert odds.get_group(i)[i, row.npi] == pytest.approx(odds.max()[i])
