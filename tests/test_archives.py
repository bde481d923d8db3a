"""Archives written to disk and read back, whole and damaged."""

import os
import zipfile

import pytest

from chatterlens import jobs
from chatterlens.sources import archives

MESSAGE = '[{"ID": "1", "Timestamp": "2025-01-01 10:00:00", "Contents": "hi"}]'
FILES = {"messages/c5/messages.json": MESSAGE, "messages/c5/channel.json": '{"name": "chess"}', "messages/a b+%é.txt": "x" * 50,
         "README.txt": "ü"}


def scan(spark, rows, root, work):
    return archives.ArchiveScan(spark.createDataFrame(rows, "archive_path string, is_folder boolean"), root, work)


def write_zip(root, name, files, mode="w"):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, mode, zipfile.ZIP_DEFLATED) as z:
        for member, body in files:
            z.writestr(member, body)
    return path


@pytest.fixture
def landing(scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    write_zip(root, "a/b/c/one.ZIP", [("messages/", ""), *FILES.items()])
    for member, body in FILES.items():
        path = os.path.join(root, "deep/er/folder", member)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(body)
    os.makedirs(os.path.join(root, "empty"))
    return root


@pytest.mark.parametrize("split", [archives.SPLIT_BYTES, 10])
def test_zip_files_and_folders_at_any_depth(spark, scratch_dir, landing, monkeypatch, split):
    monkeypatch.setattr(archives, "SPLIT_BYTES", split)
    found = scan(spark, [("a/b/c/one.ZIP", False), ("deep/er/folder", True), ("empty", True)], landing, f"{scratch_dir}/splits")
    rows = found.entries().collect()
    for archive in ("a/b/c/one.ZIP", "deep/er/folder"):
        assert {r.path: r.body for r in rows if r.archive_path == archive and r.kind == "file"} == FILES
    folder = sorted((r.entry_no, r.path) for r in rows if r.archive_path == "deep/er/folder" and r.kind == "file")
    assert [path for _, path in folder] == sorted(FILES)
    assert len(rows) == 2 * len(FILES) + 3 and found.unreadable().count() == 0
    assert [r.archive_path for r in archives.find_zip_archives(spark, landing).collect()] == ["a/b/c/one.ZIP"]


def test_small_archives_share_tasks(spark, scratch_dir):
    most = spark.sparkContext.defaultParallelism * 4
    names = [f"{n}.zip" for n in range(most + 9)]
    for name in names:
        write_zip(scratch_dir, name, [("a.txt", name)])
    entries = scan(spark, [(name, False) for name in names], scratch_dir, f"{scratch_dir}/splits").entries()
    assert entries.rdd.getNumPartitions() == most
    assert sorted(r.body for r in entries.collect()) == sorted(names)


def test_damage_stays_where_it_is(spark, scratch_dir):
    path = write_zip(scratch_dir, "damaged.zip", [(f"messages/c{n}/messages.json", "[]" * 50) for n in range(30)])
    with zipfile.ZipFile(path) as z:
        info = z.infolist()[20]
    with open(path, "r+b") as f:  # made up for the test: one member's data is overwritten
        f.seek(info.header_offset + 30 + len(info.filename))
        f.write(b"\xff" * 4)
    with open(os.path.join(scratch_dir, "broken.zip"), "w") as f:
        f.write("not a zip archive")  # made up for the test
    with pytest.warns(UserWarning):
        write_zip(scratch_dir, "twice.zip", [("a.txt", "old"), ("b.txt", "b"), ("a.txt", "new")])
    found = scan(spark, [(name, False) for name in ("damaged.zip", "broken.zip", "twice.zip", "missing.zip")], scratch_dir,
                 f"{scratch_dir}/splits")
    rows = found.entries().collect()
    assert {r.entry_no for r in rows if r.archive_path == "damaged.zip"} == set(range(30)) - {20}
    assert sorted((r.entry_no, r.body) for r in rows if r.archive_path == "twice.zip") == [(1, "b"), (2, "new")]
    assert {r.archive_path for r in found.unreadable().collect()} == {"broken.zip", "missing.zip"}


def test_landed_archives_become_messages(spark, scratch_dir, landing):
    landed = spark.createDataFrame([(1, "x", "a/b/c/one.ZIP", False), (2, "y", "deep/er/folder", True), (3, "z", "gone.zip", False)],
                                   "upload_id long, account_id string, archive_path string, is_folder boolean")
    rows = jobs.ingest_landed_archives(landed, landing, f"{scratch_dir}/out").collect()
    assert sorted((r.upload_id, r.account_id, r.message_id, r.channel_name) for r in rows) == [(1, "x", "1", "chess"), (2, "y", "1", "chess")]
    assert {r.upload_id: r.status for r in spark.read.parquet(f"{scratch_dir}/out/audit").collect()} == {
        1: "ok", 2: "ok", 3: "corrupt_archive"}
