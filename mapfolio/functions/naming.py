"""Build names and titles for pages and bundles, and parse page file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PDF_SUFFIX = ".pdf"
# Bundles are written to this subfolder of the folder containing their pages.
BUNDLE_FOLDER = "output"
# Default theme and id length, as used for a municipal atlas.
DEFAULT_THEME = "Territoire"
DEFAULT_ID_LENGTH = 5


def page_name(perimeter_id: Column, num: Column) -> Column:
    """Build the page file name ``<id>_<num>.pdf``."""
    return F.concat(perimeter_id, F.lit("_"), num.cast("string"), F.lit(PDF_SUFFIX))


def sheet_title(name: Column, num: Column, count: Column) -> Column:
    """Return a title such as ``Name (1/15)``, or null if the name is null."""
    page_label = F.concat(num.cast("string"), F.lit("/"), count.cast("string"))
    return F.concat(name, F.lit(" ("), page_label, F.lit(")"))


def bundle_name(perimeter_id: Column, theme: Column | str) -> Column:
    """Build the bundle file name ``<id><theme>.pdf``."""
    return F.concat(perimeter_id, F.lit(theme), F.lit(PDF_SUFFIX))


def bundle_path(folder: Column, perimeter_id: Column, theme: Column | str) -> Column:
    """Build the bundle path ``<folder>/output/<id><theme>.pdf``."""
    return F.concat(
        folder, F.lit(f"/{BUNDLE_FOLDER}/"), bundle_name(perimeter_id, theme)
    )


def is_page_name(file_name: Column) -> Column:
    """Return whether a file name ends with ``.pdf`` (case-sensitive)."""
    return file_name.endswith(PDF_SUFFIX)


def page_key(file_name: Column, id_length: Column | int = DEFAULT_ID_LENGTH) -> Column:
    """Return a page's perimeter grouping key: the first ``id_length`` characters of its base name."""
    return F.left(F.substring_index(file_name, "/", -1), F.lit(id_length))


def full_id(file_name: Column) -> Column:
    """Return the text before the last underscore, or null if there is no underscore."""
    suffix_length = F.length(F.substring_index(file_name, "_", -1))
    return F.when(
        file_name.contains("_"),
        F.left(file_name, F.length(file_name) - suffix_length - 1),
    )


def sheet_number(file_name: Column) -> Column:
    """Parse the number (1 to 18 digits) from a ``_<num>.pdf`` suffix, or return null if none matches."""
    return F.regexp_extract(file_name, r"_([0-9]{1,18})\.pdf\z", 1).try_cast("long")


def encode_path_segment(code: Column) -> Column:
    """Encode a code as a safe path segment. Null, empty and padded codes remain distinct."""
    return F.coalesce(F.concat(F.lit("code-"), F.url_encode(code)), F.lit("none"))
