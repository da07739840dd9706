"""Erased renters: blank in every copy and file, rows and other values kept."""

from __future__ import annotations

import glob
import os

import pytest

from reelhouse import jobs
from reelhouse.sources.layers import BRONZE, layer_path
from tests.compare import  rows_of_spark

TABLES = ("renters", "addresses")

ERASED_SQL = """
with erased as (select customer_id, address_id from renters where customer_id in ({ids})),
lonely as (
    select address_id from erased
    where address_id not in (select address_id from renters where customer_id not in ({ids}))
)
select r.customer_id, r.store_id,
       case when e.customer_id is null then r.first_name else '' end,
       case when e.customer_id is null then r.last_name else '' end,
       case when e.customer_id is null then r.email end,
       r.address_id,
       case when l.address_id is null then a.address else '' end,
       case when l.address_id is null then a.postal_code end,
       case when l.address_id is null then a.phone else '' end
from renters r
left join (select distinct customer_id from erased) e using (customer_id)
left join addresses a on a.address_id = r.address_id
left join (select distinct address_id from lonely) l on l.address_id = a.address_id
"""


@pytest.fixture()
def stored(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    lake, backups = f"{scratch_dir}/lake", f"{scratch_dir}/backups"
    jobs.silver_to_warehouse(spark, tables, lake, tables=TABLES)
    jobs.rental_backup_csv(spark, tables, "2025-01-01", backups)
    return tables, lake, backups


def _files(root: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**/*.*", recursive=True)}


def test_a_new_load_does_not_bring_erased_values_back(spark, stored):
    tables, lake, _ = stored
    ids = [r.customer_id for r in spark.read.parquet(f"{tables}/renters.parquet").limit(5).collect()]
    after = rows_of_spark(jobs.renter_erasure(spark, ids, lake))
    jobs.silver_to_warehouse(spark, tables, lake, tables=TABLES)
    assert rows_of_spark(jobs.renter_erasure(spark, [], lake)) == after
    bronze = spark.read.parquet(layer_path(lake, BRONZE, "renters"))
    assert bronze.where(bronze["customer_id"].isin(ids)).where("first_name <> '' or email is not null").isEmpty()
