"""Loads that meet late landings, overflowing totals, split runs and stops half way (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest

from spendlens import schemas
from spendlens.sources.pages import parse_bodies

RUN = "batch_id bigint, started_at timestamp_ntz"


def _records(spark, rows):
    """Wire records from (batch_id, ad_id, date, conversion values)."""
    made = [
        {"batch_id": b, "campaign_id": "c", "adset_id": "s", "ad_id": ad, "date_start": day, "spend": "1.00",
         "conversions": [{"action_type": "x", "value": v} for v in values]}
        for b, ad, day, values in rows
    ]
    return spark.createDataFrame(made, schemas.INSIGHT_RECORDS)


def _runs(spark, *ids):
    return spark.createDataFrame([(i, dt.datetime(2025, 11, 1, i)) for i in ids], RUN)


BODIES = [
    '{"data":[{"campaign_name":": 5 off","spend":1.50}]}', '{"data":[{"spend":1.2.3}]}', '{"data":[{"spend":007}]}',
    '{"data":[{"spend":2025-10-01}]}', "{'data':[]}", '{"data":[]} x', '{"data":[]},{"data":[]}', '{"data":[],"paging":5}',
    '{"data":[{"campaign_name":"a\\", \\"b\\": 7, c","spend":-1e5}]}', '{"data":5}', "[]", "", '{"data":[{"spend":1,}]}',
]


def test_page_bodies_are_json_as_python_reads_it(spark):
    def usable(body):
        try:
            page = json.loads(body)
        except ValueError:
            return False
        return isinstance(page, dict) and isinstance(page.get("data"), list)

    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(BODIES)], "page_id long, http_status int, body string")
    got = {r.page_id: r for r in parse_bodies(pages).collect()}
    assert [got[i].usable for i in range(len(BODIES))] == [usable(b) for b in BODIES]
    assert (got[0].page.data[0].campaign_name, got[0].page.data[0].spend) == (": 5 off", "1.50")
    assert got[8].page.data[0].campaign_name == 'a", "b": 7, c'
