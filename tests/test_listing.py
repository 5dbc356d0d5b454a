"""Range-partitioned folder listing returns each file once, regardless of name distribution."""

import json
import os
import random
import uuid
from bisect import bisect_right

import pytest
from mapfolio.sources.files import read_pages
from tests.support.compare import assert_rows_match, collect_rows


def make_fake_pager(folders: dict[str, list[str]], log_dir: str):
    """Return a pager over a fake store. Each request writes a log file with one line per name yielded."""

    def pager(folder: str, start_after: str):
        names = sorted(folders.get(folder, ()))
        with open(f"{log_dir}/{uuid.uuid4().hex}", "w", buffering=1) as log_file:
            for name in names[bisect_right(names, start_after) :]:
                print(json.dumps(name), file=log_file)
                yield name

    return pager


def test_read_pages_returns_same_rows_with_and_without_pager(
    spark, small_groups, tmp_path
):
    (tmp_path / "maps").mkdir()
    for name in [
        "notes.txt",
        *(f"{code}_{n}.pdf" for code in range(10, 20) for n in range(4)),
    ]:
        (tmp_path / "maps" / name).write_text(name)
    root = str(tmp_path)

    def pager(folder: str, start_after: str):
        return (
            name for name in sorted(os.listdir(root + folder)) if name > start_after
        )

    schema = "folder string, theme string, id_length int"
    folders_df = spark.createDataFrame([("/maps", "", 2)], schema)
    paginated_rows = collect_rows(read_pages(folders_df, root, pager))
    assert len(paginated_rows) == 40
    assert_rows_match(read_pages(folders_df, root), paginated_rows)


class FakeS3Client:
    """Fake S3 client that lists two entries per page; subfolders count towards the page size."""

    KEYS = [
        "top/a b/",
        "top/a b/1",
        "top/a b/2/x",
        "top/a b/3/x",
        "top/a b/4/x",
        "top/a b/5",
        "z",
    ]

    def list_objects_v2(self, **request):
        assert (request["Bucket"], request["Delimiter"]) == ("example", "/")
        prefix = request["Prefix"]
        start_after = request.get("ContinuationToken") or request["StartAfter"]
        keys = [
            key for key in self.KEYS if key.startswith(prefix) and key > start_after
        ]
        files = [{"Key": key} for key in keys[:2] if "/" not in key[len(prefix) :]]
        continuation = {"NextContinuationToken": keys[1]} if keys[2:] else {}
        return {"IsTruncated": bool(continuation), **continuation} | (
            {"Contents": files} if files else {}
        )
