"""Helpers to build and parse small PDF files independently of the library under test."""

import hashlib
import re
import struct
import zlib
from collections.abc import Callable

from tests.support.tables import grouped, is_intact


def assemble_pdf(bodies: list[bytes], root: int = 1) -> bytes:
    """Build a PDF file from object bodies, numbering the objects from 1."""
    data = b"%PDF-1.4\n"
    xref_table = b"0000000000 65535 f \n"
    for number, body in enumerate(bodies, 1):
        xref_table += b"%010d 00000 n \n" % len(data)
        data += b"%d 0 obj\n%b\nendobj\n" % (number, body)
    size = len(bodies) + 1
    trailer = b"trailer\n<</Size %d/Root %d 0 R>>\nstartxref\n%d\n" % (
        size,
        root,
        len(data),
    )
    return data + b"xref\n0 %d\n" % size + xref_table + trailer + b"%%EOF\n"


def make_stream_object(content: bytes, entries: bytes = b"") -> bytes:
    return b"<</Length %d%b>>\nstream\n%b\nendstream" % (len(content), entries, content)


def compress_pdf(data: bytes, predictor: bool = False, hybrid: bool = False) -> bytes:
    """Convert a file from :func:`assemble_pdf` to PDF 1.5, with an object stream and an xref stream.

    A ``hybrid`` file also ends with an xref table, which lists the compressed objects as free.
    """
    objects, out = read_objects(data), b"%PDF-1.5\n"
    stream_number = len(objects) + 1
    entries = [(0, 0, 0)]
    index = []
    packed = b""
    for number, (text, raw) in objects.items():
        if raw is None:
            entries.append((2, stream_number, len(index)))
            index.append(b"%d %d " % (number, len(packed)))
            packed += text + b"\n"
        else:
            entries.append((1, len(out), 0))
            out += b"%d 0 obj\n%b\nstream\n%b\nendstream\nendobj\n" % (
                number,
                text,
                raw,
            )
    header = b"".join(index)
    stream_dict = b"/Type/ObjStm/Filter/FlateDecode/N %d/First %d" % (
        len(index),
        len(header),
    )
    entries.append((1, len(out), 0))
    out += b"%d 0 obj\n%b\nendobj\n" % (
        stream_number,
        make_stream_object(zlib.compress(header + packed), stream_dict),
    )

    xref_offset = len(out)
    rows = [struct.pack(">BHB", *entry) for entry in (*entries, (1, xref_offset, 0))]
    trailer = b"/Size %d%b" % (len(rows), re.findall(rb"/Root \d+ 0 R", data)[-1])
    stream_dict = b"/Type/XRef/Filter/FlateDecode/W[1 2 1]" + trailer
    if predictor:
        stream_dict += b"/DecodeParms<</Predictor 12/Columns 4>>/Index[0 2 2 %d]" % (
            len(rows) - 2
        )
        pairs = zip(rows, [bytes(4), *rows])
        rows = [bytes([2, *((a - b) % 256 for a, b in zip(*pair))]) for pair in pairs]
    out += b"%d 0 obj\n%b\nendobj\n" % (
        stream_number + 1,
        make_stream_object(zlib.compress(b"".join(rows)), stream_dict),
    )
    if hybrid:
        free_entry = b"0000000000 65535 f \n"
        xref_table = b"".join(
            b"%010d 00000 n \n" % offset if kind == 1 else free_entry
            for kind, offset, _ in entries
        )
        xref_offset, trailer = len(out), b"trailer\n<<%b/XRefStm %d>>\n" % (
            trailer,
            xref_offset,
        )
        out += b"xref\n0 %d\n%b%b" % (len(entries), xref_table, trailer)
    return out + b"startxref\n%d\n%%%%EOF\n" % xref_offset


def make_pdf(*contents: bytes, paper: bytes = b"842 595") -> bytes:
    """Build a PDF with one page per content stream; pages inherit their size from the page tree."""
    kids = b" ".join(b"%d 0 R" % (3 + 2 * page) for page in range(len(contents)))
    bodies = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[%b]/Count %d/MediaBox[0 0 %b]>>"
        % (kids, len(contents), paper),
    ]
    for content in contents:
        page = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (len(bodies) + 2)
        bodies += [page, make_stream_object(content)]
    return assemble_pdf(bodies)


def read_objects(data: bytes) -> dict[int, tuple[bytes, bytes | None]]:
    """Return each object's text and stream, validating all offsets and lengths."""
    assert is_intact(data)
    xref_table = data[int(data.split()[-2]) :]
    entries = re.findall(rb"(\d{10}) 00000 n \n", xref_table)
    assert xref_table.startswith(b"xref\n0 %d\n" % (len(entries) + 1))
    assert b"/Size %d" % (len(entries) + 1) in xref_table
    pattern = re.compile(rb"(\d+) 0 obj\n(.*?)\n(stream|endobj)\n", re.DOTALL)
    matches = {
        number: pattern.match(data, int(offset))
        for number, offset in enumerate(entries, 1)
    }
    objects = {}
    for number, match in matches.items():
        assert int(match[1]) == number
        content = None
        if match[3] == b"stream":
            length, indirect_ref = re.search(
                rb"/Length (\d+)( 0 R)?", match[2]
            ).groups()
            end = match.end() + int(matches[int(length)][2] if indirect_ref else length)
            assert data.startswith(b"\nendstream\nendobj\n", end)
            content = data[match.end() : end]
        objects[number] = match[2], content
    return objects


def read_pdf(data: bytes) -> list[dict]:
    """Return each page's ``paper``, decompressed ``content`` and the objects it ``uses``, in order."""
    objects = read_objects(data)

    def get_reference(text: bytes, name: bytes) -> int:
        return int(re.search(name + rb" (\d+) 0 R", text)[1])

    def collect_dependencies(text: bytes, seen: frozenset) -> list:
        refs = [
            int(number) for number in re.findall(rb"(?<!/Parent )\b(\d+) 0 R", text)
        ]
        direct = [objects[number] for number in refs if number not in seen]
        transitive = [
            item
            for body, _ in direct
            for item in collect_dependencies(body, seen.union(refs))
        ]
        return [
            (re.sub(rb"\d+ 0 R|\s", b"", body), raw) for body, raw in direct
        ] + transitive

    def collect_pages(
        number: int, parent: int | None, paper: tuple | None
    ) -> list[dict]:
        text, _ = objects[number]
        assert parent is None or get_reference(text, b"/Parent") == parent
        if box := re.search(rb"/MediaBox ?\[(.*?)\]", text):
            west, south, east, north = map(float, box[1].split())
            paper = east - west, north - south
        if kids := re.search(rb"/Kids ?\[(.*?)\]", text):
            pages = [
                p
                for kid in kids[1].split()[::3]
                for p in collect_pages(int(kid), number, paper)
            ]
            assert re.search(rb"/Count %d\b" % len(pages), text)
            return pages
        entries, raw = objects[get_reference(text, b"/Contents")]
        content = zlib.decompress(raw) if b"FlateDecode" in entries else raw
        return [
            {
                "paper": paper,
                "content": content,
                "uses": set(collect_dependencies(text, frozenset([number]))),
            }
        ]

    catalog, _ = objects[get_reference(data[data.rindex(b"trailer") :], b"/Root")]
    return collect_pages(get_reference(catalog, b"/Pages"), None, None)


def extract_locator_frames(page: dict) -> list[str]:
    """Return the rectangles drawn by a page's form XObjects."""
    assert page["content"].count(b"/Shared Do") == 1
    forms = (
        raw for text, raw in page["uses"] if b"/Form" in text and b"FlateDecode" in text
    )
    return re.findall(
        r"(?:-?\d+ ){4}re", b" ".join(map(zlib.decompress, forms)).decode()
    )


def extract_page_labels(data: bytes) -> list[str]:
    entries = re.findall(rb"(\d+)<</P<(\w+)>>>", data[data.rindex(b"/PageLabels") :])
    assert [int(page_index) for page_index, _ in entries] == list(range(len(entries)))
    return [bytes.fromhex(text.decode()).decode("utf-16") for _, text in entries]


def extract_page_texts(page: dict) -> list[str]:
    texts = re.findall(r"/ActualText<(\w+)>", page["content"].decode())
    return [bytes.fromhex(text).decode("utf-16") for text in texts]


def make_page_sort_key(order: str) -> Callable[[dict], tuple]:
    """Return a key function that sorts page files within a bundle."""

    def sort_key(file: dict) -> tuple:
        match = order == "number" and re.search(
            r"_([0-9]{1,18})\.pdf\Z", file["file_name"]
        )
        return not match, int(match[1]) if match else 0, file["file_name"]

    return sort_key


def expected_bundles(pages: list[dict], order: str) -> list[dict]:
    """Return the expected bundles for the page files, each with its expected ``pages``."""
    bundles, sort_key = [], make_page_sort_key(order)
    for (folder, prefix), files in grouped(pages, "folder", "perimeter_id").items():
        intact_files = sorted(
            (file for file in files if is_intact(file["file_bytes"])), key=sort_key
        )
        if merged := [
            page for file in intact_files for page in read_pdf(file["file_bytes"])
        ]:
            bundles.append(
                {
                    "folder": folder,
                    "perimeter_id": prefix,
                    "bundle_path": f"{folder}/output/{prefix}{files[0]['theme']}.pdf",
                    "files": [file["file_name"] for file in intact_files],
                    "skipped": len(files) - len(intact_files),
                    "page_count": len(merged),
                    "content_md5": hashlib.md5(
                        b"".join(p["content"] for p in merged)
                    ).hexdigest(),
                    "pages": merged,
                }
            )
    return bundles
