"""Schemas, keys and column groups of the advertising tables.

Every read in the library passes one of these schemas explicitly, so an empty
or partly written folder still yields a typed DataFrame and a drifting file is
caught at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The 17 fields of one wire record, in the order the ads API lists them.
WIRE_FIELDS = [
    "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name",
    "date_start", "spend", "impressions", "clicks", "conversions", "reach",
    "cpm", "cpp", "ctr", "cpc", "objective",
]

CONVERSION = T.StructType([
    T.StructField("action_type", S),
    T.StructField("value", S),
])
CONVERSIONS = T.ArrayType(CONVERSION)

WIRE = T.StructType([
    T.StructField(name, CONVERSIONS if name == "conversions" else S)
    for name in WIRE_FIELDS
])

# One API response page: the records plus the paging envelope.
PAGE = T.StructType([
    T.StructField("data", T.ArrayType(WIRE)),
    T.StructField("paging", S),  # JSON text, read apart from the records
])

# The 17 columns of a column batch, in the order the loader binds them.
COLUMN_BATCH_FIELDS = [
    "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name",
    "date", "spend", "impressions", "clicks", "conversions", "reach",
    "cpm", "cpp", "ctr", "cpc", "objective",
]

KEY = ["campaign_id", "adset_id", "ad_id", "date"]
NAME_COLUMNS = ["campaign_name", "adset_name", "ad_name"]
METRICS = ["spend", "impressions", "clicks", "conversions", "reach", "cpm", "cpp", "ctr", "cpc"]
# The columns an upsert overwrites on a key match; id, status and created_at stay.
UPDATE_COLUMNS = NAME_COLUMNS + METRICS + ["objective"]

SPEND = T.DecimalType(12, 2)
RATE = T.DecimalType(10, 2)
CTR_ROW = T.DecimalType(7, 4)
SUM_MONEY = T.DecimalType(22, 2)
RATIO = T.DecimalType(24, 2)

# Typed value columns of a fact row, in table order.
FACT_VALUE_TYPES = {
    "campaign_id": S, "campaign_name": S, "adset_id": S, "adset_name": S,
    "ad_id": S, "ad_name": S, "date": T.DateType(),
    "spend": SPEND, "impressions": T.IntegerType(), "clicks": T.IntegerType(),
    "conversions": T.IntegerType(), "reach": T.IntegerType(),
    "cpm": RATE, "cpp": RATE, "ctr": CTR_ROW, "cpc": RATE, "objective": S,
}
FACT_VALUE_COLUMNS = list(FACT_VALUE_TYPES)

FACTS = T.StructType(
    [T.StructField("id", S)]
    + [T.StructField(n, t) for n, t in FACT_VALUE_TYPES.items()]
    + [T.StructField("status", S), T.StructField("created_at", T.TimestampNTZType())]
)
FACT_COLUMNS = FACTS.fieldNames()
# What a store keeps beside the fact columns: the run that last wrote a row's values, in run
# order; NULL for rows that no run has written.
LAST_RUN = "last_run"
STORED_FACTS = T.StructType(
    list(FACTS.fields)
    + [T.StructField(LAST_RUN, T.StructType([
        T.StructField("started_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    ]))]
)

INSIGHT_RECORDS = T.StructType(
    [T.StructField("batch_id", T.LongType())] + list(WIRE.fields)
)

INSIGHT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_url", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

COLUMN_BATCHES = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(n, T.ArrayType(S)) for n in COLUMN_BATCH_FIELDS]
)

SYNC_RUNS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("account_id", S),
    T.StructField("kind", S),
    T.StructField("as_of", T.DateType()),
    T.StructField("lookback_days", T.IntegerType()),
    T.StructField("since", T.DateType()),
    T.StructField("until", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("landed_as", S),
])

REGISTRY = T.StructType([
    T.StructField("slug", S),
    T.StructField("title", S),
    T.StructField("author", S),
    T.StructField("description", S),
    T.StructField("file", S),
    T.StructField("created_at", T.DateType()),
])
REGISTRY_COLUMNS = REGISTRY.fieldNames()

REGISTRY_FILE = T.StructType([
    T.StructField("entry_no", T.LongType()),
    T.StructField("slug", S),
    T.StructField("title", S),
    T.StructField("author", S),
    T.StructField("description", S),
    T.StructField("file", S),
    T.StructField("created", S),
])

# Flattened wire records with their page coordinates.
PAGE_RECORDS = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("batch_id", T.LongType()),
     T.StructField("position", T.IntegerType())]
    + list(WIRE.fields)
)

CAMPAIGN_BUDGETS = T.StructType([
    T.StructField("campaign_id", S),
    T.StructField("month", T.DateType()),
    T.StructField("budget", SPEND),
])

TABLES = {
    "insight_records": INSIGHT_RECORDS,
    "insight_pages": INSIGHT_PAGES,
    "column_batches": COLUMN_BATCHES,
    "sync_runs": SYNC_RUNS,
    "ad_insights": FACTS,
    "dashboard_registry": REGISTRY,
    "registry_file": REGISTRY_FILE,
    "campaign_budgets": CAMPAIGN_BUDGETS,
}

ROLLUP_MEASURES = ["spend", "impressions", "clicks", "conversions"]
