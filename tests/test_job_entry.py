"""The command line of the shop table jobs."""

import pytest

from orchard.plans import retail_io


def test_load_replaces_one_month(spark, tiny_dir, tmp_path):
    target, rejected = f"{tmp_path}/lines", f"{tmp_path}/rejected"
    options = ["--load", tiny_dir, "--target", target, "--quarantine", rejected]
    retail_io.main([*options, "--month", "2024-06"])
    june = spark.read.parquet(target)
    assert [r[0] for r in june.select("order_month").distinct().collect()] == ["2024-06"]
    count = june.count()
    retail_io.main(options)
    table = spark.read.parquet(target)
    assert table.count() == retail_io.retail_load(spark, tiny_dir).count() > count
    assert table.where("order_month = '2024-06'").count() == count
    with pytest.raises(SystemExit):
        retail_io.main(["--load", tiny_dir])
