"""Previews of order lines, as rows and transposed."""

import pytest

from shipwise.plans import batch


@pytest.mark.parametrize("job", [batch.preview_head, batch.preview_tail])
def test_transposed_previews_hold_the_same_values(spark, odd_tables, job):
    rows = job(spark, odd_tables, n=3)
    turned = job(spark, odd_tables, n=3, transposed=True)
    assert turned.columns == ["column_name", "1", "2", "3"]
    cells = turned.collect()
    assert [r.column_name for r in cells] == rows.columns[1:]
    as_text = rows.selectExpr(*[f"cast({c} as string) {c}" for c in rows.columns]).orderBy("position").collect()
    assert [tuple(r)[1:] for r in cells] == [tuple(row[c] for row in as_text) for c in rows.columns[1:]]
