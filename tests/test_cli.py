"""The command line runs a report and writes its result."""

from __future__ import annotations

import os

from reelhouse.__main__ import main


def test_cli_takes_deliveries_one_after_another(spark, data_root, scratch_dir):
    rentals = spark.read.parquet(os.path.join(data_root, "sf0.01", "rentals.parquet"))
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/lake"
    for rest in (0, 1):
        rentals.where(f"staff_id % 2 = {rest}").write.mode("append").parquet(source)
        main(["current_rentals_stream", source, out])
        main(["current_rentals_merge", source, f"{out}/merged"])
    expected = rentals.select("rental_id").distinct().count()
    assert spark.read.parquet(f"{out}/current").count() == spark.read.parquet(f"{out}/merged").count() == expected


def test_cli_erases_renters(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    lake, request = f"{scratch_dir}/lake", f"{scratch_dir}/request"
    main(["silver_to_warehouse", tables, f"{scratch_dir}/counts", "--work-root", lake])
    spark.read.parquet(f"{tables}/renters.parquet").select("customer_id").limit(3).write.parquet(request)
    main(["renter_erasure", request, lake])
    assert spark.read.parquet(f"{lake}/silver/renters").where("first_name = '' and email is null").count() >= 3
