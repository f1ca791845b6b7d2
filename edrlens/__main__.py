"""``python -m edrlens``: write the report tables (see :mod:`edrlens.report_tables`)."""

from pyspark.sql import SparkSession

from edrlens.report_tables import run

if __name__ == "__main__":
    session = SparkSession.builder.appName("edrlens-reports").enableHiveSupport().getOrCreate()
    for table, rows in run(session).items():
        print(table, rows)
