"""The command line runs the report and ingest jobs end to end."""

from __future__ import annotations

from storepulse import cli
from storepulse.session import run_folder


def test_report_and_ingest_jobs(spark, sf_small):
    out = run_folder(spark, "cli")
    cli.run(spark, ["category_peak_hour_job", "--root", sf_small, "--out", out + "/peak"])
    lines = [r.value for r in spark.read.text(out + "/peak").collect()]
    assert lines and all("\tMost Popular Hour: " in line for line in lines)
    assert [line.split("\t")[0] for line in lines] == sorted(line.split("\t")[0] for line in lines)
    cli.run(spark, ["transactions_ingest", "--root", sf_small, "--out", out + "/txn"])
    clean = spark.read.parquet(out + "/txn/clean")
    flagged = spark.read.parquet(out + "/txn/quarantine")
    assert clean.count() > 0 and flagged.where("issue IS NULL").count() == 0
    cli.run(spark, ["category_top_products_job", "--root", sf_small, "--out", out + "/top"])
    assert spark.read.text(out + "/top/parts").count() > 0


def test_jobs_on_ordinary_csv_files(spark, tmp_path):
    log, sales, catalog = (str(tmp_path / f"{n}.csv") for n in ("log", "sales", "products"))
    for path, lines in {
        log: ["LogID,UserID,ActivityType,ProductID,ActivityTimestamp", "1,5,Browse,7,2026-01-01 10:00:00",
              "2,5,Browse,7,2026-01-01 10:05:00"],
        sales: ["TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp",
                "1,5,Tech,7,1,9.50,2026-01-01 11:00:00"],
        catalog: ["ProductID,ProductName,ProductCategory,Price", '7,"Lamp, small",Tech,9.50'],
    }.items():
        with open(path, "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")

    def report(job, folder, *sources):
        cli.run(spark, [job, *sources, "--out", str(tmp_path / job)])
        return [r.value for r in spark.read.text(str(tmp_path / job) + folder).collect()]

    assert report("engaged_users_job", "", "--activity", log) == ["5\t2"]
    assert report("product_conversion_job", "/report", "--activity", log, "--transactions", sales) == [
        "7\tTech, ConversionRate: 0.5, CumulativeRevenue: 9.50"]
    assert report("category_peak_hour_job", "", "--transactions", sales) == [
        "Tech\tMost Popular Hour: 11 with 1 purchases"]
    assert len(report("category_top_products_job", "/parts", "--transactions", sales, "--catalog", catalog)) == 1
    assert report("top_products_csv_export", "/merged", "--parts", str(tmp_path / "category_top_products_job/parts")) == [
        "Category,ProductName,TotalRevenue,Price", 'Tech,"Lamp, small",9.50,9.50']
