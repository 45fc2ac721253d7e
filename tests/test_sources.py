"""Sources and sinks: CSV landing folders and partitioned Bronze tables keep values and types."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.plans import warehouse as wh
from quayside.plans.model import Shipping
from quayside.session import new_run_dir
from quayside.sources.landing import Landing
from quayside.sources.schemas import BRONZE_PARTITIONS, ENTITIES, SCHEMAS
from quayside.sources.sinks import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_csv_landing_reads_like_parquet(spark, data_dir):
    src = Landing(f"{data_dir}/odd")
    folder = new_run_dir(spark, "t-csv")
    for entity in ("bookings", "ports"):
        # Spark's CSV writer trims spaces unless told not to; the landing files keep them.
        (src.read(spark, entity).write.option("header", True).option("emptyValue", "\"\"").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{entity}"))
    csv = Landing(folder, "csv")
    for entity in ("bookings", "ports"):
        back = csv.read(spark, entity)
        assert back.schema == SCHEMAS[entity]
        assert rows(back) == rows(src.read(spark, entity))


def test_bronze_round_trip_keeps_raw_values(spark, data_dir):
    root = f"{data_dir}/odd"
    w = wh.Warehouse.create(spark, root)
    report = {r.entity: r for r in w.bronze_ingest().collect()}
    assert all(r.status == "SUCCESS" for r in report.values())
    m = Shipping(spark, root)
    for entity in ENTITIES:
        stored = w.bronze(entity)
        assert stored.select(*m.raw(entity).columns).schema == m.raw(entity).schema
        assert rows(stored.select(*m.raw(entity).columns)) == rows(m.raw(entity)), entity
        assert stored.where(F.col("_source_object") != entity).count() == 0
    assert set(BRONZE_PARTITIONS) <= set(ENTITIES)
    again = {r.entity: r.rows_written for r in w.bronze_ingest().collect()}
    assert again == {e: r.rows_written for e, r in report.items()}


def test_partition_text_survives(spark):
    # Made up for the test: text that folder names alone would turn into NULL or a number.
    values = [None, "", " ", "007", "1e3", "=", "a/b=c", "__HIVE_DEFAULT_PARTITION__", "2024-01-01", "Ä "]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)] * 2, "kind string, n int")
    store = TableStore(new_run_dir(spark, "t-partitions"))
    assert store.overwrite(df, "bronze", "t", ["kind"]) == 20
    back = store.read(spark, "bronze", "t")
    assert back.columns == ["kind", "n"] == store.columns(spark, "bronze", "t") and rows(back) == rows(df)
    changed = df.where("n in (0, 1, 3)").selectExpr("kind", "n + 100 n")
    store.replace_partitions(changed, "bronze", "t", ["kind"])
    store.add(df.where("n = 1"), "bronze", "t", ["kind"])
    assert rows(store.read(spark, "bronze", "t", df.schema)) == rows(
        df.where("n not in (0, 1, 3)").union(changed).union(df.where("n = 1")))


def test_csv_files_with_odd_text_reach_bronze(spark):
    # Made up for the test: quotes, commas and line breaks in text, a number that is none, and missing entities.
    names = ['plain', ' two  spaces ', 'a "quoted", word', 'line\nbreak\r\nand more', "back\\slash", "", None, "Ünï\u2028", 'x"']
    text = spark.createDataFrame([(f"P{i}", n, "12" if i % 2 else "1x2", f"ports/f{i % 3}.csv") for i, n in enumerate(names * 2)],
                                 "port_id string, port_name string, annual_capacity_teu string, _source_file string")
    missing = [f.name for f in SCHEMAS["ports"] if f.name not in text.columns]
    full = text.withColumns({c: F.lit(None).cast("string") for c in missing}).select(*SCHEMAS["ports"].fieldNames())
    root = new_run_dir(spark, "t-csv-text")
    (full.withColumn("file", F.col("_source_file")).repartition("file").write.partitionBy("file")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{root}/ports"))
    w = wh.Warehouse.create(spark, Landing(root, "csv", blanks=False))
    for _ in range(2):
        report = {r.entity: r for r in w.landing_ingest().collect()}
        assert tuple(report["ports"])[1:] == (3, 18, 18, "SUCCESS", None)
        assert report["users"].status == "ERROR" and "users" in report["users"].reason
    stored = w.bronze("ports").select("port_id", "port_name", "annual_capacity_teu", "_source_path")
    assert rows(stored) == rows(text.selectExpr(
        "port_id", "nullif(port_name, '')", "if(annual_capacity_teu = '12', 12L, null)", "_source_file"))


def test_partitioned_tables_take_one_pass_over_their_rows(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(i):
        read.add(1)
        return i, i % 3, f"status {i % 2}"

    rows = spark.sparkContext.parallelize(range(600), 4).map(counted).toDF("id long, month long, status string")
    store = TableStore(new_run_dir(spark, "t-one-pass"))
    for i, by in enumerate((["month"], ["status"]), start=1):
        assert store.overwrite(rows, "gold", by[0], by) == 600
        assert read.value == i * 600
        stored = store.read(spark, "gold", by[0]).select(*rows.columns)
        assert sorted(map(tuple, stored.collect())) == [(i, i % 3, f"status {i % 2}") for i in range(600)]


def test_clustered_rows_are_written_where_they_are(spark):
    store, rows_of_a_day = TableStore(new_run_dir(spark, "t-clustered")), spark.range(0, 8, 1, 4).selectExpr("id", "1 day")
    for clustered, files in ((False, 1), (True, 4)):
        assert store.overwrite(rows_of_a_day, "gold", "t", ["day"], clustered) == 8
        assert len(store.read(spark, "gold", "t").inputFiles()) == files


def test_facts_keep_the_order_of_silver_folders_unless_a_history_is_large(spark):
    told = {}

    class Recording(TableStore):
        def overwrite(self, df, layer, name, partition_by=(), clustered=False):
            told[name] = clustered
            return 0

    w = wh.Warehouse.create(spark, "unused")
    w.store, w.fact, w.small = Recording("unused"), lambda name: None, lambda entity: entity != "accounts"
    w.gold_facts_build()
    assert told == {"fact_bookings": False, "fact_cargo_events": True, "fact_cases": False}


def test_stored_tables_are_smaller_than_by_default(spark, small, tmp_path):
    bookings = Landing(small).read(spark, "bookings").coalesce(1)
    bookings.write.option("compression", "snappy").parquet(f"{tmp_path}/default")
    store = TableStore(str(tmp_path / "tables"))
    store.overwrite(bookings, "bronze", "bookings")
    store.add(bookings, "bronze", "added")
    store.append(bookings, "bronze", "appended", 1)

    def size(folder):
        return sum(p.stat().st_size for p in folder.rglob("*.parquet"))

    for name in ("bookings", "added", "appended"):
        assert size(tmp_path / "tables/bronze" / name) < 0.85 * size(tmp_path / "default")
        assert store.read(spark, "bronze", name).count() == bookings.count()
