"""Files of a dataset export."""

from custlake.sources import landing


def test_csv_files_are_compressed(spark, tmp_path):
    landing.dataset_export(spark, {"numbers": spark.range(3)}, str(tmp_path))
    assert list((tmp_path / "csv" / "numbers").glob("part-*.csv.gz"))
    assert spark.read.option("header", "true").csv(str(tmp_path / "csv" / "numbers")).count() == 3
