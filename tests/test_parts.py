import datetime as dt
from cohortlake.sources.files import read_report_files, write_report_files

from tests.conftest import spark_rows


def _reports(spark):
    """Made-up reports with the values that files most easily damage."""
    schema = ("level string, date date, orgId bigint, app struct<appName: string>, campaignId bigint, campaignName string, "
              "adgroupId bigint, adGroupName string, keywordId bigint, keyword string, modificationTime timestamp, "
              "_metadata_file_modified_at timestamp, localSpend struct<amount: string>, impressions bigint, taps bigint, "
              "installs bigint, countriesOrRegions array<string>")
    at = dt.datetime(2025, 6, 1, 23, 59, 59, 123457)
    rows = []
    for day in range(1, 7):
        date = dt.date(2025, 6, day)
        rows += [("campaign", date, 2**62 + 1, ("Äpp",), 2**53 + day, ' "quoted"\nsecond line\r\n\ttab ', None, None, None, None, at, at, ("1.25",), 1, 2, 3, ["DE", "FR"]),
                 ("keyword", date, None, None, None, None, 7, None, 2**63 - 1, " フォト   \\n", at, at, None, 0, 0, 0, [])] * 2
    return spark.createDataFrame(rows, schema)


def test_report_files_keep_every_value(spark, tmp_path):
    reports = _reports(spark)
    back = read_report_files(spark, write_report_files(reports, f"{tmp_path}/files"), dt.date(2025, 6, 2), dt.date(2025, 6, 4))
    assert spark_rows(back.select(*reports.columns)) == spark_rows(reports.where("date between '2025-06-02' and '2025-06-04'"))
    assert "PartitionFilters: [isnotnull(report_date" in back._jdf.queryExecution().toString()
