"""Tests for link discovery and file ingestion into the bronze layer."""

import pytest

from pagetide.plans import ingest
from pagetide.sources.storage import save
from pagetide.sources.tables import read_table
from tests.awkward import MARCH_FOLDER
from tests.listings import listed_links, expected_march_manifest, served_bodies
from tests.support import assert_rows_equal, at, dump_path, create_dataframe


def read_bronze_files(root) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.glob("bronze/**/*")
        if path.is_file()
    }


@pytest.fixture
def site(spark, awkward):
    return read_table(spark, awkward, "listing_pages"), read_table(
        spark, awkward, "dump_files"
    )


def test_link_catalog(spark, data_dir):
    expected = [
        (*link, min(timestamps), max(timestamps))
        for link, timestamps in listed_links(data_dir).items()
    ]
    assert_rows_equal(ingest.listing_link_catalog(spark, data_dir), expected)


def test_catalog_links_tolerates_malformed_url(spark):
    pages_df = create_dataframe(
        spark,
        [(MARCH_FOLDER, at(1), '<a href="http://[x/pageviews-20260301-000000.gz">')],
        "listing_pages",
    )
    assert ingest.catalog_links(pages_df).first().bronze_key == dump_path(1)


def test_catalog_links_tolerates_malformed_html(spark):
    # The malformed HTML is synthetic.
    html = '<![unknown]> <![ if old ]> <a href="pageviews-20260301-000000.gz"> <!['
    pages_df = create_dataframe(spark, [(MARCH_FOLDER, at(1), html)], "listing_pages")
    assert ingest.catalog_links(pages_df).first().bronze_key == dump_path(1)


def test_month_manifest(spark, data_dir):
    assert_rows_equal(
        ingest.ingest_month_to_bronze(spark, data_dir),
        expected_march_manifest(data_dir),
    )


def test_sample_manifest(spark, sample):
    links = expected_march_manifest(sample)
    expected = [
        (position, *link[:4], len(links))
        for position, link in enumerate(links[:5], start=1)
    ]
    assert_rows_equal(ingest.ingest_sample_to_bronze(spark, sample), expected)


def test_ingest_preserves_file_contents_and_overwrites_on_rerun(
    site, awkward, tmp_path
):
    root = tmp_path / "my lake"
    bodies = served_bodies(awkward)
    expected = {
        key: bodies[url]
        for url, key, status, *_ in expected_march_manifest(awkward)
        if status == "landed"
    }
    ingest.ingest_month(*site, 2026, 3, str(root))
    (root / dump_path(1)).write_bytes(b"stale")
    ingest.ingest_month(*site, 2026, 3, str(root))
    assert read_bronze_files(root) == expected


def test_write_failure_does_not_affect_other_files(site, tmp_path):
    (tmp_path / dump_path(1, 1) / "in the way").mkdir(parents=True)
    manifest = (
        ingest.ingest_sample(*site, 2026, 3, 3, str(tmp_path))
        .orderBy("place")
        .collect()
    )
    outcomes = [(row.status, row.error_text is None) for row in manifest]
    assert outcomes == [("landed", True), ("failed", False), ("landed", True)]
    assert set(read_bronze_files(tmp_path)) == {dump_path(1, 0), dump_path(1, 2)}


def test_second_resume_skips_already_ingested_files(spark, tmp_path):
    urls = [f"{MARCH_FOLDER}pageviews-20260301-0{hour}0000.gz" for hour in range(4)]
    far_future = at(90_000)
    files = [
        (urls[0], 200, at(1), b"0"),
        (urls[1], 200, far_future, b"1"),
        (urls[2], 200, None, b"2"),
        (urls[3], 404, None, b""),
    ]
    attempts = [
        (1, urls[0], at(1), "ok", None),
        (2, urls[1], at(1), "ok", None),
        (3, urls[2], far_future, None, None),
    ]
    dumps_df = create_dataframe(spark, files, "dump_files")
    log_path = str(tmp_path / "log")
    save(create_dataframe(spark, attempts, "upload_log"), log_path)

    def resume():
        return [
            row.action
            for row in ingest.resume_ingest(dumps_df, log_path, str(tmp_path))
            .orderBy("url")
            .collect()
        ]

    assert resume() == ["skipped", "landed", "landed", "failed"]
    assert read_bronze_files(tmp_path) == {dump_path(1, 1): b"1", dump_path(1, 2): b"2"}
    assert resume() == ["skipped", "skipped", "skipped", "failed"]
    assert (
        spark.read.parquet(log_path).select("attempt_id").distinct().count()
        == 3 + 3 + 1
    )
