"""Declared schemas of the three inputs: EDRs, the MIME lookup and the gateway rules.

Nothing is inferred at read time: inference costs an extra pass over the data and,
for XML, changes the shape of ``rule`` depending on what the file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names used throughout the reports.
HOUR = "hour"
MINUTE = "minute"
SUBSCRIBER = "radius_user_name"
DOWNLINK = "transaction_downlink_bytes"
UPLINK = "transaction_uplink_bytes"
TOTAL = "transaction_total_bytes"
REPLY_CODE = "http_reply_code"
URL = "http_url"
CONTENT_TYPE = "http_content_type"
GGSN_IP = "ggsn_ip"
GGSN_NAME = "ggsn_name"
DOMAIN = "domain_name"
HITS = "url_hits_count"
TONNAGE = "tonnage"
PERCENT = "percent_tonnage"
EVENT_TIME = "event_time"
INGEST_TIME = "ingest_time"
EDR_ID = "edr_id"
START_TEXT = "transaction_start_time"
END_TEXT = "transaction_end_time"

# Full EDR record as delivered by the probe, in storage order.
EDR_SCHEMA = T.StructType(
    [
        T.StructField(EDR_ID, T.LongType()),
        T.StructField(EVENT_TIME, T.TimestampType()),
        T.StructField(INGEST_TIME, T.TimestampType()),
        T.StructField(HOUR, T.IntegerType()),
        T.StructField(MINUTE, T.IntegerType()),
        T.StructField(START_TEXT, T.StringType()),
        T.StructField(END_TEXT, T.StringType()),
        T.StructField(SUBSCRIBER, T.StringType()),
        T.StructField(GGSN_IP, T.StringType()),
        T.StructField(URL, T.StringType()),
        T.StructField(CONTENT_TYPE, T.StringType()),
        T.StructField(REPLY_CODE, T.StringType()),
        T.StructField(DOWNLINK, T.LongType()),
        T.StructField(UPLINK, T.LongType()),
    ]
)

EDR_COLUMNS = [f.name for f in EDR_SCHEMA.fields]

# The nine columns the five traffic reports read, in their fixed order.
REPORT_COLUMNS = [
    HOUR,
    MINUTE,
    SUBSCRIBER,
    DOWNLINK,
    UPLINK,
    REPLY_CODE,
    URL,
    CONTENT_TYPE,
    GGSN_IP,
]

# Headerless two-column CSV: MIME type -> content category.
LOOKUP_SCHEMA = T.StructType(
    [T.StructField("mime", T.StringType()), T.StructField("category", T.StringType())]
)
LOOKUP_DDL = "mime STRING, category STRING"

# One <ggsn> element: attributes get the prefix ``prefix_``; rule and condition are
# always lists, so a file whose gateways hold one rule each still loads the same way.
CONDITION_TYPE = T.StructType([T.StructField("prefix_value", T.StringType())])
RULE_TYPE = T.StructType([T.StructField("condition", T.ArrayType(CONDITION_TYPE))])
GATEWAY_SCHEMA = T.StructType(
    [
        T.StructField("prefix_name", T.StringType()),
        T.StructField("prefix_region", T.StringType()),
        T.StructField("rule", T.ArrayType(RULE_TYPE)),
    ]
)
GATEWAY_XML_OPTIONS = {"rowTag": "ggsn", "attributePrefix": "prefix_", "valueTag": "val"}
