"""Open-ended metric names give a bounded number of columns and lose no value."""

from __future__ import annotations

from diarylake.operators import documents as doc_ops
from diarylake.operators import flatten as flat
from diarylake.operators.nest import assemble_documents
from diarylake.plans import ingest
from diarylake.schema import FOOD_FIXED, OTHER_METRICS
from diarylake.session import work_folder
from diarylake.sources.store import Store
from tests.fixtures import doc, documents, food


def _docs(spark, names, start=0):
    """Made-up days whose one food has the metrics of each list."""
    return documents(spark, [
        doc(user_id=f"u{start + i}", meals={"lunch": [food(short_name="x", nutrition={n: float(len(n)) for n in own})]})
        for i, own in enumerate(names)
    ])


def test_rare_metrics_share_a_map(spark):
    odd = [[f"odd {i}x{k}" for k in range(100)] for i in range(100)]
    docs = _docs(spark, [["calories", "iron", "unit", *own] for own in odd])
    tables = flat.flatten_documents(doc_ops.chosen_documents(docs))
    assert len(tables.foods.columns) == len(FOOD_FIXED) + flat.MOST_METRIC_COLUMNS + 1
    assert {"iron", "metric_unit", OTHER_METRICS} < set(tables.foods.columns)
    assert OTHER_METRICS not in tables.exercises.columns + tables.goals.columns
    for r in assemble_documents(tables).collect():
        found = dict(r.meals["lunch"][0].nutrition_information)
        found["unit"] = found.pop("metric_unit")
        assert found == {n: float(len(n)) for n in ["calories", "iron", "unit", *odd[int(r.user_id[1:])]]}


def test_a_stored_column_is_used_however_rare_its_metric_becomes(spark):
    store = Store.open(spark, work_folder(spark, "test-metrics"))
    ingest.load(store, _docs(spark, [["iron", "zinc"]]), publish=False)
    ingest.load(store, _docs(spark, [[f"new {i}x{k}" for k in range(10)] for i in range(30)] + [["zinc"]], start=1), publish=False)
    foods = store.read("foods")
    assert foods.where("zinc = 4").count() == 2 and OTHER_METRICS in foods.columns
    kept = sum(len(d.meals["lunch"][0].nutrition_information) for d in assemble_documents(ingest.store_tables(store)).collect())
    assert kept == 303
