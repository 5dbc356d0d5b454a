"""Select exported page files, group them into bundles and run data quality checks on them.

A *pages* DataFrame has ``folder``, ``file_name``, the ``perimeter_id`` used for bundling and the
folder's ``theme``. Content is reduced to flags or hashes before any shuffle that does not need it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import documents, naming
from mapfolio.operators.numbering import number_rows_per_key, with_running_totals
from mapfolio.operators.sheets import with_layer_attributes
from mapfolio.operators.skew import HotKeys, first_per_key, lookup_join, salted_join
from mapfolio.runtime import reliable_checkpoint

FILE_KEY = ("folder", "file_name")
BUNDLE_KEY = ("folder", "perimeter_id")
# Approximate size limit for one part of a bundle.
MAX_PART_BYTES = 1 << 30


def get_latest_files(listings: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest version of each file in the listing log.

    No shuffle is needed if the log is already partitioned by ``partition_cols``, which must be
    derived from the file path.
    """
    keys = list(dict.fromkeys([*partition_cols, *FILE_KEY]))
    return first_per_key(listings, keys, [F.desc("modified_at"), F.desc("listing_id")])


def files_to_pages(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the PDF files directly in the given folders, with ``perimeter_id`` and ``theme``."""
    return with_perimeter_id(
        files.join(folders.select("folder", "theme", "id_length"), "folder")
    )


def with_perimeter_id(files: DataFrame) -> DataFrame:
    """Filter to PDF files, derive ``perimeter_id`` from the file name and drop ``id_length``."""
    file_name = F.col("file_name")
    key = naming.page_key(file_name, F.col("id_length"))
    return (
        files.filter(naming.is_page_name(file_name))
        .withColumn("perimeter_id", key)
        .drop("id_length")
    )


def get_current_pages(listings: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the latest version of each page in the given folders from the listing log."""
    return get_latest_files(files_to_pages(listings, folders))


def page_perimeters(pages: DataFrame) -> DataFrame:
    """Return the distinct perimeters of each folder."""
    return pages.select(*BUNDLE_KEY).distinct()


def match_pages(pages: DataFrame, perimeters: DataFrame) -> DataFrame:
    """Return the pages that match ``perimeters`` on folder and perimeter id (the name prefix)."""
    return lookup_join(pages, perimeters, BUNDLE_KEY)


def page_sort_keys(order: str) -> list[Column]:
    """Return sort keys within a bundle: by ``"name"`` (_10 precedes _2) or by ``"number"``."""
    file_name = F.col("file_name")
    sheet_number = naming.sheet_number(file_name)
    keys_by_order = {
        "name": [file_name],
        "number": [sheet_number.isNull(), sheet_number, file_name],
    }
    if order not in keys_by_order:
        raise ValueError(f"order must be one of {sorted(keys_by_order)}, not {order!r}")
    return keys_by_order[order]


def page_sort_string(order: str) -> Column:
    """Encode the keys of :func:`page_sort_keys` as a single string with the same sort order."""
    *numeric_keys, file_name = page_sort_keys(order)
    padded = (
        F.format_string("%019d", F.zeroifnull(key.cast("long"))) for key in numeric_keys
    )
    return F.concat(*padded, file_name)


def with_page_position(
    pages: DataFrame, order: str = "name", hot: HotKeys | None = None
) -> DataFrame:
    """Add ``<order>_position``, the 1-based position of each page in its bundle."""
    return number_rows_per_key(
        pages, BUNDLE_KEY, page_sort_keys(order), f"{order}_position", hot
    )


def split_bundles(
    pages: DataFrame,
    max_files: int,
    order: str = "name",
    part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Split large bundles into consecutive parts by appending _2, _3, ... to ``theme``.

    A part has at most ``max_files`` files and, excluding its last file, is under ``part_bytes``.
    No pages are dropped. Each part is a separate file, so a large bundle is written in parallel.
    """
    if not 1 <= max_files <= part_bytes:
        raise ValueError(
            f"a part must hold from 1 to {part_bytes} files, not {max_files}"
        )
    # Clamp each file's weight between an even share of a part and the part's full capacity.
    min_weight = part_bytes // max_files
    capacity = F.lit(min_weight * max_files)
    weight = F.least(F.greatest("size_bytes", F.lit(min_weight)), capacity)
    metadata = reliable_checkpoint(
        pages.select(*FILE_KEY, "perimeter_id", "size_bytes")
    )
    running_totals = with_running_totals(
        metadata, BUNDLE_KEY, page_sort_keys(order), {"filled": weight}
    )
    part_number = F.call_function("div", F.col("filled") - weight, capacity) + 1
    later_parts = running_totals.select(*FILE_KEY, part_number.alias("_part")).filter(
        "_part > 1"
    )
    joined = lookup_join(pages, later_parts, FILE_KEY, "left")
    return joined.withColumn("theme", F.concat_ws("_", "theme", "_part")).drop("_part")


def collect_in_page_order(value: Column, order: str = "name") -> Column:
    """Return an aggregate expression that collects ``value`` into an array in page order."""
    keyed = F.struct(
        F.struct(*page_sort_keys(order)).alias("key"), value.alias("value")
    )
    return F.sort_array(F.collect_list(keyed))["value"]


def bundle_manifest(pages: DataFrame, order: str = "name") -> DataFrame:
    """Return one row per bundle with its name and ordered files, without reading file content."""
    bundle_name = naming.bundle_name(F.col("perimeter_id"), F.col("theme")).alias(
        "bundle_name"
    )
    return pages.groupBy(*BUNDLE_KEY, bundle_name).agg(
        collect_in_page_order(F.col("file_name"), order).alias("files"),
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def flag_misordered_pages(pages: DataFrame) -> DataFrame:
    """Return each page's position by name and by sheet number, and flag mismatches."""
    sheet_number = naming.sheet_number(F.col("file_name")).alias("sheet_number")
    metadata = reliable_checkpoint(
        pages.select(*FILE_KEY, "perimeter_id", sheet_number)
    )
    hot = HotKeys(metadata, BUNDLE_KEY)
    ranked = with_page_position(
        with_page_position(metadata, "name", hot), "number", hot
    )
    return ranked.withColumn(
        "misplaced", F.col("name_position") != F.col("number_position")
    )


def find_key_collisions(pages: DataFrame) -> DataFrame:
    """Return the full ids in bundles where a numbered page's id differs from ``perimeter_id``."""
    file_name = F.col("file_name")
    numbered = pages.filter(naming.sheet_number(file_name).isNotNull())
    ids = numbered.groupBy(*BUNDLE_KEY, naming.full_id(file_name).alias("full_id"))
    ids = reliable_checkpoint(ids.agg(F.count("*").alias("file_count")))
    has_collision = F.bool_or(F.col("full_id") != F.col("perimeter_id")).alias("mixed")
    bundles = ids.groupBy(*BUNDLE_KEY).agg(
        F.count("*").alias("ids_in_bundle"), has_collision
    )
    return salted_join(ids, bundles.filter("mixed").drop("mixed"), BUNDLE_KEY)


def expected_pages(
    grid: DataFrame, communes: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return the distinct pages expected in each region folder, with their lowest ``gid``."""
    sheets = grid.groupBy("perimeter_id", "num").agg(F.min("gid").alias("gid"))
    file_name = naming.page_name(F.col("perimeter_id"), F.col("num")).alias("file_name")
    return (
        with_layer_attributes(sheets, communes, "commune_code", "region_code")
        .join(folders.select("folder", "region_code"), "region_code")
        .select(*BUNDLE_KEY, file_name, "gid")
    )


def reconcile_pages(
    listings: DataFrame, folders: DataFrame, expected: DataFrame
) -> DataFrame:
    """Label expected and actual pages in region folders as ok, damaged, missing or unexpected."""
    validated = listings.withColumn("intact", documents.is_intact(F.col("file_bytes")))
    actual = get_current_pages(validated, folders.filter(F.isnotnull("region_code")))
    status = (
        F.when(F.isnull("gid"), "unexpected")
        .when(F.isnull("listing_id"), "missing")
        .when(F.col("intact"), "ok")
        .otherwise("damaged")
    )
    joined = expected.join(
        actual.select(*FILE_KEY, "listing_id", "intact"), list(FILE_KEY), "full"
    )
    return joined.select(*FILE_KEY, status.alias("status"), "gid", "listing_id")


def preflight_pages(listings: DataFrame, folders: DataFrame) -> DataFrame:
    """Report each file's status, page count and paper size, flagging unusual sizes per folder."""
    content = F.col("file_bytes")
    paper_size = F.struct("width_pt", "height_pt")
    status = F.coalesce(documents.damage(content), F.lit("intact")).alias("status")
    inspected = files_to_pages(listings, folders).select(
        "*", status, documents.paper(content).alias("paper")
    )
    pages = reliable_checkpoint(
        get_latest_files(inspected).select(*FILE_KEY, "status", "paper.*")
    )
    size_counts = (
        pages.filter(F.isnotnull("page_count"))
        .groupBy("folder", paper_size.alias("size"))
        .count()
    )
    most_frequent = F.min(F.struct(-F.col("count"), "size"))["size"].alias("usual")
    joined = lookup_join(
        pages, size_counts.groupBy("folder").agg(most_frequent), ["folder"], "left"
    )
    is_outlier = F.when(F.isnotnull("page_count"), paper_size != F.col("usual"))
    return joined.withColumn("odd_paper", is_outlier).drop("usual")


def find_duplicate_pages(listings: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the intact page files with duplicate content, compared by SHA-256."""
    content = F.col("file_bytes")
    bundle_digest_key = ["digest", *BUNDLE_KEY]
    digest = F.when(documents.is_intact(content), F.unhex(F.sha2(content, 256)))
    hashed = get_current_pages(listings.withColumn("digest", digest), folders).filter(
        F.isnotnull("digest")
    )
    pages = reliable_checkpoint(
        hashed.select(*bundle_digest_key, "file_name", "listing_id", "modified_at")
    )

    first_id = F.min(F.struct("modified_at", "listing_id"))["listing_id"].alias(
        "first_listing_id"
    )
    duplicate_groups = (
        pages.groupBy("digest")
        .agg(F.count("*").alias("copies"), first_id)
        .filter("copies > 1")
    )
    bundle_duplicates = (
        pages.groupBy(*bundle_digest_key).count().filter(F.col("count") > 1)
    )
    duplicates = salted_join(pages, duplicate_groups, ["digest"])
    return salted_join(
        duplicates,
        bundle_duplicates,
        bundle_digest_key,
        "left",
        HotKeys(pages, bundle_digest_key),
    ).select(
        *FILE_KEY,
        "listing_id",
        "copies",
        "first_listing_id",
        F.isnotnull("count").alias("same_bundle"),
    )


def find_stale_bundles(pages: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return bundles to withdraw (perimeter deleted) or reprint (changed since export)."""
    changes = latest_changes.select(
        F.col("commune_code").alias("perimeter_id"),
        F.when(F.col("deleted"), "withdraw").otherwise("reprint").alias("action"),
        "change_id",
        "effective_at",
    )
    stale_count = F.count_if(F.col("modified_at") < F.col("effective_at"))
    return (
        lookup_join(
            pages.select(*FILE_KEY, "perimeter_id", "modified_at"),
            changes,
            ["perimeter_id"],
        )
        .groupBy("folder", *changes.columns)
        .agg(F.count("*").alias("file_count"), stale_count.alias("stale_files"))
        .filter("action = 'withdraw' OR stale_files > 0")
    )
