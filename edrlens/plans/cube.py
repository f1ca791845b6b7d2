"""Traffic by every combination of date, hour, gateway and content category, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import normalize_mime, total_bytes, utc_date
from edrlens.operators import broadcast_if_bounded
from edrlens.plans.reports import GATEWAY_MAP_SQL


def traffic_cube(edr: DataFrame, lookup: DataFrame, gateways: DataFrame) -> DataFrame:
    """Records and bytes for each of the 16 subsets of (event_date, hour, ggsn_name, category).

    ``dims`` names the subset, so a subtotal differs from a row whose own value is missing. A
    record with several gateways or categories appears under each, but only once in a subtotal over them.

    Records are summed up by address and content type before they meet gateways and categories, so
    what is repeated for the subsets is small. One grouping over dates and hours then gives all subtotals.
    """
    summed = edr.groupBy(
        utc_date().alias("event_date"), S.HOUR, F.col(S.GGSN_IP).alias("_ip"), normalize_mime().alias("_mime")
    ).agg(F.count(F.lit(1)).alias("records"), F.sum(F.coalesce(total_bytes(), F.lit(0))).alias(S.TONNAGE))
    names = gateways.groupBy(F.col(S.GGSN_IP).alias("_ip")).agg(F.collect_set(S.GGSN_NAME).alias("_names"))
    kinds = lookup.groupBy(F.col("mime").alias("_mime")).agg(F.collect_set("category").alias("_categories"))
    listed = summed.join(broadcast_if_bounded(names), "_ip", "left").join(broadcast_if_bounded(kinds), "_mime", "left")

    def or_missing(values: str) -> Column:
        return F.when(F.size(F.coalesce(values, F.array())) > 0, F.col(values)).otherwise(F.array(F.lit(None).cast("string")))

    def cell(name: Column | None, category: Column | None) -> Column:
        nothing = F.lit(None).cast("string")
        return F.struct(
            F.lit(name is not None).alias("by_name"), F.lit(category is not None).alias("by_category"),
            (nothing if name is None else name).alias(S.GGSN_NAME), (nothing if category is None else category).alias("category"),
        )

    gateways_, categories = or_missing("_names"), or_missing("_categories")
    both = F.flatten(F.transform(gateways_, lambda n: F.transform(categories, lambda c: cell(n, c))))
    cells = F.concat(
        F.array(cell(None, None)), F.transform(gateways_, lambda n: cell(n, None)), F.transform(categories, lambda c: cell(None, c)), both
    )
    keys = ["by_name", "by_category", S.GGSN_NAME, "category"]
    rows = listed.select("event_date", S.HOUR, "records", S.TONNAGE, F.inline(cells))
    sets = [[*times, *keys] for times in (["event_date", S.HOUR], ["event_date"], [S.HOUR], [])]
    dims = F.concat_ws(
        ",", F.when(F.grouping("event_date") == 0, "event_date"), F.when(F.grouping(S.HOUR) == 0, S.HOUR),
        F.when(F.col("by_name"), S.GGSN_NAME), F.when(F.col("by_category"), "category"),
    )
    totals = rows.groupingSets(sets, "event_date", S.HOUR, *keys).agg(dims.alias("dims"), F.sum("records").alias("records"), F.sum(S.TONNAGE).alias(S.TONNAGE))
    return totals.select("dims", "event_date", S.HOUR, S.GGSN_NAME, "category", "records", S.TONNAGE)


TRAFFIC_CUBE_SQL = rf"""
WITH gw AS (SELECT DISTINCT * FROM ({GATEWAY_MAP_SQL})),
l AS (SELECT DISTINCT mime, category FROM mime_lookup WHERE category IS NOT NULL),
e AS (SELECT row_number() OVER () AS n, CAST(timezone('UTC', event_time) AS DATE) AS event_date, hour, ggsn_ip,
             regexp_replace(regexp_replace(split_part(lower(http_content_type), ';', 1), '^"', ''), '"$', '') AS mime,
             coalesce(transaction_downlink_bytes + transaction_uplink_bytes, 0) AS bytes FROM edr),
j AS (SELECT e.*, ggsn_name, category FROM e LEFT JOIN gw USING (ggsn_ip) LEFT JOIN l USING (mime)),
-- A record counts once in each group, though it may have several gateways or categories there.
g AS (SELECT grouping(event_date) AS d, grouping(hour) AS h, grouping(ggsn_name) AS s, grouping(category) AS c,
             event_date, hour, ggsn_name, category, list(DISTINCT {{'n': n, 'bytes': bytes}}) AS found
      FROM j GROUP BY CUBE (event_date, hour, ggsn_name, category))
SELECT concat_ws(',', CASE d WHEN 0 THEN 'event_date' END, CASE h WHEN 0 THEN 'hour' END,
                 CASE s WHEN 0 THEN 'ggsn_name' END, CASE c WHEN 0 THEN 'category' END) AS dims,
       event_date, hour, ggsn_name, category, len(found) AS records, CAST(list_sum([f.bytes FOR f IN found]) AS BIGINT) AS tonnage
FROM g WHERE len(found) > 0
"""
