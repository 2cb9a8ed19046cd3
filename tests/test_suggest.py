"""Category proposals recover withheld mappings from the news texts."""

import os
import random

from pyspark.sql import functions as F

from feedmart.operators import categories as cat
from feedmart.operators import suggest
from feedmart.plans import report_jobs
from feedmart.sources.tables import load_tables


def held_out_accuracy(spark, tables_dir, folds=5, seed=11):
    t = load_tables(spark, tables_dir)
    rows = suggest.name_rows(t.news, t.feed_sources).cache()
    labels = cat.live_mappings(t.category_map, t.news_categories).filter(F.length("raw_category") > 0)
    big = rows.groupBy("source", "raw_category").count().filter("count >= 5")
    names = [tuple(r) for r in labels.join(big, ["source", "raw_category"])
             .select("source", "raw_category", "category_id").collect()]
    random.Random(seed).shuffle(names)
    hits = total = 0
    for k in range(folds):
        held = names[k::folds]
        kept = [n for n in names if n not in held]
        kept_df = spark.createDataFrame(kept, "source string, raw_category string, category_id long")
        model = suggest.fit(rows.join(kept_df, ["source", "raw_category"]))
        held_df = spark.createDataFrame([n[:2] for n in held], "source string, raw_category string")
        pred = {(r.source, r.raw_category): r.category_id
                for r in suggest.propose(model, rows.join(held_df, ["source", "raw_category"])).collect()}
        carried = {n[2] for n in kept}
        for s, name, truth in held:
            if truth in carried:
                total += 1
                hits += pred.get((s, name)) == truth
    rows.unpersist()
    return hits, total


def test_held_out_names_get_their_category_back(spark, sf001):
    tables_dir = os.path.join(os.path.dirname(sf001), "sf0.1")
    for seed in (7, 11, 23):
        hits, total = held_out_accuracy(spark, tables_dir, seed=seed)
        assert total >= 20
        assert hits / total >= 0.8, (seed, hits, total)


def test_proposals_cover_unmapped_names(spark, sf001):
    got = report_jobs.suggest_category_map(spark, sf001)
    t = load_tables(spark, sf001)
    unmapped = cat.unmapped_categories(t.news, t.category_map, t.news_categories, t.feed_sources)
    want = {(r.source, r.raw_category) for r in unmapped.filter(F.length("raw_category") > 0).collect()}
    rows = got.collect()
    assert {(r.source, r.raw_category) for r in rows} == want
    known = {r.category_id for r in t.news_categories.collect()}
    assert all(r.category_id in known and 0.0 <= r.score <= 1.0 for r in rows)
