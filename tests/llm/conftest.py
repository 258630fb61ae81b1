import pytest


@pytest.fixture(scope="session", autouse=True)
def package_on_workers(spark):
    from decklake.llm.packaging import ship_package

    ship_package(spark)


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, source]) tuples, with extra columns named like internal ones."""
    from pyspark.sql import functions as F

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None) for r in rows]
        return (spark.createDataFrame(full, "doc_id long, text string, source string").repartition(3)
                .withColumns({c: F.lit(1) for c in ("size", "rank", "block", "key", "bits", "score", "last", "node")}))

    return make
