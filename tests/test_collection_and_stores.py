"""Collection runs, the document store, the keyed document table and the warehouse sink."""

import os
import tempfile

from pyspark.sql import functions as F
from decklake.plans import warehouse_jobs as wj
from decklake.sources.document_table import merge_documents, read_document_table
from decklake.sources.tables import read_documents
from tests.helpers import data_dir, rows_of_spark


def test_document_table_merge_is_idempotent_and_newest_wins(spark):
    folder = data_dir("odd")
    docs = read_documents(spark, folder)
    root = os.path.join(tempfile.mkdtemp(prefix="table-test-"), "docs")
    late = docs.filter(F.col("written_at") >= "2025-06-01")
    early = docs.filter(F.col("written_at") < "2025-06-01")
    merge_documents(late, root, buckets=4)
    merge_documents(early, root, buckets=4)
    once = rows_of_spark(read_document_table(spark, root))
    merge_documents(early, root, buckets=4)
    assert rows_of_spark(read_document_table(spark, root)) == once
    want = rows_of_spark(wj.documents(spark, folder, ["name", "date", "organizer", "format", "nb_players",
                                                      "players", "matches"])
                         .select("id", "name", "date", "organizer", "format", "nb_players", "players",
                                 "matches", "written_at"))
    assert once == want


def test_document_table_merge_writes_only_what_is_newer(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="table-test-"), "table")
    docs = read_documents(spark, data_dir("sf0.001"))
    merge_documents(docs, root)
    merge_documents(docs, root)
    written = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(root)
    assert written.count() == docs.select("id").distinct().count()


def test_loose_page_files(spark):
    from decklake.sources.tables import read_pages_files

    root = tempfile.mkdtemp(prefix="pages-test-")
    os.makedirs(os.path.join(root, "site", "tournament", "t1"))
    # Made-up saved pages.
    with open(os.path.join(root, "site", "tournament", "t1", "standings.html"), "w") as fh:
        fh.write("<html>\n<body>a</body>\n</html>")
    with open(os.path.join(root, "site", "index.html"), "w") as fh:
        fh.write("<html><body>b</body></html>")
    rows = read_pages_files(spark, os.path.join(root, "site"), "https://play.example").collect()
    assert sorted(r.url for r in rows) == ["https://play.example/index.html",
                                           "https://play.example/tournament/t1/standings.html"]
    assert all(r.status == 200 and r.html.startswith("<html>") for r in rows)


def test_card_array_files_keep_element_order(spark):
    import json

    from decklake.operators.documents import first_catalog_cards
    from decklake.sources.tables import read_card_array_json

    folder = tempfile.mkdtemp(prefix="cards-json-")
    fields = ["full_url", "name", "card_type", "stage", "evolves_from", "element_type", "hp", "attack",
              "attack_effect", "ability", "ability_effect", "weakness", "retreat", "illustrator",
              "flavor_text", "extension"]

    def card(url, name):
        return {f: (url if f == "full_url" else name if f == "name" else "") for f in fields}

    # Made-up exports: u1 repeats with another name in a later file.
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump([card("u1", "First"), card("u2", "Two")], fh, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as fh:
        json.dump([card("u1", "Later")], fh, indent=2)
    rows = read_card_array_json(spark, folder)
    assert sorted((r.pos, r.full_url, r.name) for r in rows.collect()) == [
        (0, "u1", "First"), (1, "u2", "Two"), (2, "u1", "Later")]
    assert {r.full_url: r.name for r in first_catalog_cards(rows).collect()} == {"u1": "First", "u2": "Two"}


def test_loose_pages_below_a_folder_whose_name_ends_an_earlier_one(spark, tmp_path):
    from decklake.sources.tables import read_pages_files

    root = tmp_path / "website" / "site"
    (root / "deep").mkdir(parents=True)
    for name in ("index.html", "deep/page.html"):
        (root / name).write_text("<p>x</p>")
    urls = {r.url for r in read_pages_files(spark, str(root), "https://play.example").collect()}
    assert urls == {"https://play.example/index.html", "https://play.example/deep/page.html"}
