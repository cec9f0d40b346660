"""Declared schemas of every table the pipeline reads or writes.

Tables are read with these schemas instead of inferring them, so a file with a
drifted layout fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The record layout a streaming reader of the event topic receives.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The nine payload fields of an ad event, in message order.
PAYLOAD_FIELDS = [
    ("user_id", T.LongType()),
    ("event_name", T.StringType()),
    ("advertiser", T.StringType()),
    ("campaign", T.IntegerType()),
    ("gender", T.StringType()),
    ("income", T.StringType()),
    ("page_url", T.StringType()),
    ("region", T.StringType()),
    ("country", T.StringType()),
]
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

BRONZE = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in PAYLOAD_FIELDS]
    + [T.StructField("ingestion_time", T.TimestampType()),
       T.StructField("processed", T.BooleanType())])
BRONZE_COLUMNS = BRONZE.fieldNames()

# Fields a routed row copies from bronze unchanged.
COPIED_COLUMNS = ["id", "user_id", "event_name", "advertiser", "campaign",
                  "gender", "income", "page_url"]

SILVER = T.StructType(
    [BRONZE["id"], BRONZE["user_id"], BRONZE["event_name"],
     BRONZE["advertiser"], BRONZE["campaign"], BRONZE["gender"],
     BRONZE["income"], BRONZE["page_url"],
     T.StructField("location", T.StringType()),
     T.StructField("cleaning_time", T.TimestampType()),
     T.StructField("processed", T.BooleanType())])
SILVER_COLUMNS = SILVER.fieldNames()

# A cleaning run's output: a silver row plus the table it was routed to.
ROUTED_COLUMNS = ["id", "route"] + SILVER_COLUMNS[1:]

GOLD = T.StructType([
    T.StructField("advertiser", T.StringType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("conversion_click_rate", T.DoubleType()),
    T.StructField("male_female_rate", T.DoubleType()),
    T.StructField("income_25k_50k_rate", T.DoubleType()),
    T.StructField("income_25k_below_rate", T.DoubleType()),
    T.StructField("income_50k_75k_rate", T.DoubleType()),
    T.StructField("income_75k_99k_rate", T.DoubleType()),
    T.StructField("income_100k_above_rate", T.DoubleType()),
    T.StructField("city_most_engaged", T.StringType()),
    T.StructField("campaign_most_engaged", T.StringType()),
    T.StructField("agg_time", T.TimestampType()),
])
GOLD_COLUMNS = GOLD.fieldNames()

# Table names as they appear in a table folder.
TABLE_SCHEMAS = {
    "ad_messages": TOPIC_RECORD,
    "bronze_events": BRONZE,
    "silver_events": SILVER,
    "silver_rejects": SILVER,
}

SILVER_TABLE = "silver_events"
REJECTS_TABLE = "silver_rejects"

# Longest string the relational tables accept (varchar(255)).
MAX_STRING_LENGTH = 255
