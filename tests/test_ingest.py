from pyspark.sql import functions as F

from panelcast.plans import ingest as I
from panelcast.sources.reports import parse_drop_lines


def test_parse_quoted_fields_and_bad_values(spark):
    # Made-up CSV lines for the test: a quoted comma, a doubled quote, text in an
    # integer column, an empty field, and a short row.
    good = ('1,AB1,01/02/2016 01:00:00 AM,"001XX N ""A"" ST",0110,THEFT,D,"HOUSE, YARD",false,false,'
            '111,1,7,5,06,1,2,2016,01/03/2016 01:00:00 AM,41.8,-87.6,"(41.8, -87.6)"')
    text_int = good.replace(",111,", ",N/A,")
    blank = good.replace(",AB1,", ",,")
    short = "2,AB2,01/02/2016 01:00:00 AM"
    df = spark.createDataFrame([(good,), (text_int,), (blank,), (short,)], "line string")
    rows = parse_drop_lines(df).collect()
    assert rows[0].Block == '001XX N "A" ST' and rows[0].Location_Description == "HOUSE, YARD"
    assert rows[0].bad_reasons == [] and rows[0].n_fields == 22
    assert rows[1].Beat is None and "bad_beat" in rows[1].bad_reasons
    assert rows[2].Case_Number is None and rows[2].bad_reasons == []
    assert rows[3].Block is None and "field_count" in rows[3].bad_reasons


def test_ingest_is_idempotent_and_one_row_per_id(spark, small_dir):
    first = I.ingest_report_updates(spark, small_dir).cache()
    n = first.count()
    assert first.select("id").distinct().count() == n
    again = I.ingest_report_updates(spark, small_dir)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_stepwise_drops_equal_one_batch(spark, small_dir, tmp_path):
    step = I.ReportStore(spark, str(tmp_path / "step"))
    I.apply_drops(spark, small_dir, step, max_drops_per_commit=1)
    whole = I.ReportStore(spark, str(tmp_path / "whole"))
    I.apply_drops(spark, small_dir, whole)
    a = step.table(step.last_commit()).drop("_src_file", "_src_line")
    b = whole.table(whole.last_commit()).drop("_src_file", "_src_line")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_schema_inference_profiles_every_column(spark, small_dir):
    out = {r.column_name: r for r in I.infer_report_schema(spark, small_dir).collect()}
    assert len(out) == 22 and out["Primary_Type"].inferred_type == "string"
    assert out["Latitude"].inferred_type in {"decimal", "string"}
    lines = spark.read.parquet(f"{small_dir}/report_updates.parquet").where(F.col("line_no") > 1).count()
    assert all(r.n_empty <= lines for r in out.values())


def test_csv_files_round_trip_under_declared_schema(spark, small_dir, tmp_path):
    from panelcast.sources.reports import EXPORT_NAMES, read_report_csv, read_reports

    src = read_reports(spark, small_dir).limit(300)
    out = str(tmp_path / "drops")
    src.write.option("header", True).option("escape", '"').csv(out)
    back = read_report_csv(spark, out)
    assert back.columns == EXPORT_NAMES
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_bad_fields_become_null_and_strict_mode_fails(spark, tmp_path):
    import pytest

    from panelcast.sources.reports import read_report_csv

    # Made-up drop file for the test: one good row, one with text in an integer column,
    # and one short row.
    header = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,"
              "Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,"
              "Updated On,Latitude,Longitude,Location")
    good = ('1,AB1,01/02/2016 01:00:00 AM,"001XX N ""A"" ST",0110,THEFT,D,"HOUSE, YARD",false,false,'
            '111,1,7,5,06,1,2,2016,01/03/2016 01:00:00 AM,41.8,-87.6,"(41.8, -87.6)"')
    path = tmp_path / "drop.csv"
    path.write_text("\n".join([header, good, good.replace(",111,", ",N/A,"), "2,AB2"]) + "\n")
    rows = read_report_csv(spark, str(path)).collect()
    assert rows[0].block == '001XX N "A" ST' and rows[0].beat == 111
    assert rows[1].beat is None and rows[1].ward == 7
    assert rows[2].id == 2 and rows[2].block is None
    with pytest.raises(Exception):
        read_report_csv(spark, str(path), strict=True).collect()


def test_very_long_quoted_field_parses(spark):
    # Made-up line for the test: one quoted field of a million characters with doubled quotes and commas.
    field = 'A ""B"", ' * 110_000
    line = (f'1,AB1,01/02/2016 01:00:00 AM,"{field}",0110,THEFT,D,YARD,false,false,'
            '111,1,7,5,06,1,2,2016,01/03/2016 01:00:00 AM,41.8,-87.6,"(41.8, -87.6)"')
    row = parse_drop_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.n_fields == 22 and row.bad_reasons == [] and len(row.Block) == 7 * 110_000


def test_types_are_inferred_from_all_of_a_columns_fields(spark, tmp_path):
    from panelcast.plans.ingest import infer_report_schema

    # Made-up drop lines for the test: decimals with and without a point, 39 digits, and a number too large for bigint.
    lines = ["A b,B,C,D,E", "1.5,99999999999999999999,1.5,7,", "3," + "9" * 18 + "," + "1" * 38 + ",-32769,", "-22.25,1,1,x1,"]
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/report_updates.parquet")
    got = {r.position: r for r in infer_report_schema(spark, str(tmp_path)).collect()}
    found = [(got[i].column_name, got[i].inferred_type, got[i].precision, got[i].scale, got[i].n_empty) for i in range(1, 6)]
    assert found == [("A_b", "decimal", 4, 2, 0), ("B", "decimal", 20, 0, 0), ("C", "string", None, None, 0),
                     ("D", "string", None, None, 0), ("E", "string", None, None, 3)]
