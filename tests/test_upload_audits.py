"""Test the dump file inventory and the validation of landed files against their manifest."""

from collections import Counter

from pagetide.plans import ingest
from pagetide.quality import uploads
from pagetide.sources.tables import read_table
from tests.awkward import MARCH_FOLDER
from tests.listings import listed_links, expected_march_manifest, served_bodies
from tests.support import (
    assert_rows_equal,
    at,
    dump_path,
    create_dataframe,
    read_table_rows,
)


def test_inventory_classifies_each_finding_type(spark):
    urls = [f"{MARCH_FOLDER}pageviews-20260301-0{hour}0000.gz" for hour in range(6)]
    listing_html = "".join(f'<a href="{url}">' for url in urls if url != urls[2])
    files = [(url, 200, at(2), b"body") for url in urls if url != urls[1]]
    attempts = [
        (urls[0], at(2), "ok"),
        (urls[4], at(1), "ok"),
        (urls[5], at(3), "ok"),
        (urls[5], at(3), None),
    ]
    inventory_df = uploads.build_inventory(
        create_dataframe(spark, [(MARCH_FOLDER, at(2), listing_html)], "listing_pages"),
        create_dataframe(spark, files, "dump_files"),
        create_dataframe(
            spark,
            [
                (attempt_id, *attempt, None)
                for attempt_id, attempt in enumerate(attempts)
            ],
            "upload_log",
        ),
    )
    expected_findings = [
        "current",
        "not_served",
        "unlisted",
        "never_tried",
        "republished",
        "failing",
    ]
    assert_rows_equal(
        inventory_df.select("url", "finding"), zip(urls, expected_findings)
    )


def test_inventory_has_one_row_per_url(spark, data_dir):
    last_listed_at = {
        link[0]: max(times) for link, times in listed_links(data_dir).items()
    }
    modified_at = {
        file["url"]: file["modified_at"]
        for file in read_table_rows(data_dir, "dump_files")
    }
    upload_log = sorted(
        read_table_rows(data_dir, "upload_log"),
        key=lambda row: (row["started_at"], row["attempt_id"]),
    )
    attempt_counts = Counter(row["url"] for row in upload_log)
    latest_attempts = {row["url"]: row for row in upload_log}
    bodies_by_url = served_bodies(data_dir)

    def get_expected_finding(url):
        succeeded = url in latest_attempts and latest_attempts[url]["outcome"] == "ok"
        conditions = {
            "current": succeeded
            and (
                not modified_at.get(url)
                or modified_at[url] <= latest_attempts[url]["started_at"]
            ),
            "not_served": url not in bodies_by_url,
            "unlisted": url not in last_listed_at,
            "never_tried": url not in latest_attempts,
            "republished": succeeded,
        }
        return next(
            (name for name, applies in conditions.items() if applies), "failing"
        )

    expected = [
        (url, last_listed_at.get(url), attempt_counts[url], get_expected_finding(url))
        for url in last_listed_at | modified_at
    ]
    assert_rows_equal(uploads.dump_inventory(spark, data_dir), expected)


def test_newly_landed_files_pass_integrity_audit(spark, data_dir):
    latest_by_key = {
        key: (url, size)
        for url, key, status, size, _ in expected_march_manifest(data_dir)
        if status == "landed"
    }
    assert_rows_equal(
        uploads.bronze_integrity_audit(spark, data_dir),
        [(key, *latest_by_key[key], "intact") for key in latest_by_key],
    )


def test_detects_altered_and_missing_files(spark, awkward, tmp_path):
    source_dfs = read_table(spark, awkward, "listing_pages"), read_table(
        spark, awkward, "dump_files"
    )
    manifest_df = ingest.ingest_sample(*source_dfs, 2026, 3, 3, str(tmp_path))
    # Simulate one corrupted file and one missing file.
    (tmp_path / dump_path(1, 0)).write_bytes(b"overwritten")
    (tmp_path / dump_path(1, 1)).unlink()
    audit_df = uploads.verify_landed(manifest_df, str(tmp_path)).select(
        "bronze_key", "status"
    )
    assert_rows_equal(
        audit_df,
        [
            (dump_path(1, 0), "altered"),
            (dump_path(1, 1), "missing"),
            (dump_path(1, 2), "intact"),
        ],
    )
    assert_rows_equal(
        uploads.verify_landed(manifest_df, str(tmp_path / "elsewhere")).select(
            "status"
        ),
        [("missing",)] * 3,
    )
