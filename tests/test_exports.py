"""Store reports made from delimited text and catalog tables, saved, and read back."""

from __future__ import annotations

import pytest
from emberlake.plans.catalog import new_database, retail_tables_import
from emberlake.sources.tables import STORE_TABLES, CatalogTables, FileTables, delimited_tables, read_table
from tests.oracle import check


@pytest.fixture(scope="module")
def forms(spark, tiny, tmp_path_factory):
    """The store's tables as tab-delimited text, compressed bar-delimited text and Avro, and in the catalog."""
    base = str(tmp_path_factory.mktemp("tables"))
    out = {"tabs": delimited_tables(f"{base}/tabs", "\t"), "bars": delimited_tables(f"{base}/bars", "|", compression="gzip"),
           "orc": FileTables(f"{base}/orc", "orc")}
    for form in out.values():
        for name in STORE_TABLES:
            form.write(read_table(spark, tiny, name), name)
    database = new_database()
    retail_tables_import(spark, tiny, database)
    return {**out, "catalog": CatalogTables(database)}


@pytest.mark.parametrize("form", ["tabs", "bars", "orc", "catalog"])
def test_tables_come_back_equal(spark, tiny, forms, form):
    for name in STORE_TABLES:
        want, got = read_table(spark, tiny, name), read_table(spark, forms[form], name)
        assert got.columns == want.columns and not want.exceptAll(got).count() and got.count() == want.count(), name
