"""Single-page PDF writer for rectangles, lines and text, so executors need no plotting library."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

Color = tuple[float, float, float]

TEXT_COLOR = (0.04, 0.04, 0.04)
MUTED_TEXT_COLOR = (0.32, 0.32, 0.31)
GRID_COLOR = (0.88, 0.88, 0.85)


def estimate_text_width(text: str, size: float) -> float:
    """Estimate the rendered text width in points, erring on the wide side."""
    return len(_encode_text(text)) * size * 0.56


class Page:
    """A canvas measured in points, with the origin at the top left."""

    def __init__(self, width: float, height: float):
        self.width, self.height = width, height
        self._commands = [f"1 0 0 -1 0 {height:.1f} cm"]

    def fill(
        self, x: float, y: float, width: float, height: float, color: Color
    ) -> None:
        """Draw a filled rectangle."""
        self._commands.append(
            f"{_format_rgb(color)} rg {x:.1f} {y:.1f} {width:.1f} {height:.1f} re f"
        )

    def line(
        self, points: list[tuple[float, float]], color: Color, line_width: float = 1
    ) -> None:
        """Draw a polyline through the points."""
        path = " ".join(
            f"{x:.1f} {y:.1f} {'l' if i else 'm'}" for i, (x, y) in enumerate(points)
        )
        self._commands.append(f"{_format_rgb(color)} RG {line_width:.1f} w {path} S")

    def text(
        self,
        x: float,
        y: float,
        text: str,
        size: float,
        color: Color = TEXT_COLOR,
        down: bool = False,
    ) -> None:
        """Draw text with its baseline starting at (x, y), running downwards if ``down`` is set."""
        rotation = "0 1 1 0" if down else "1 0 0 -1"
        text_state = f"/F {size:.1f} Tf {rotation} {x:.1f} {y:.1f} Tm"
        self._commands.append(
            f"{_format_rgb(color)} rg BT {text_state} <{_encode_text(text).hex()}> Tj ET"
        )

    def parts(self) -> list[bytes]:
        """Return the page size followed by the compressed content stream, for ``document``."""
        return [
            b"%.1f %.1f" % (self.width, self.height),
            _compress_commands(self._commands),
        ]

    def to_pdf(self) -> bytes:
        """Serialise the page as a complete PDF document."""
        return b"".join(document(iter(self.parts())))


def draw_square_markers(
    x: float, ys: Iterable[float], size: float, color: Color
) -> bytes:
    """Return an extra content stream with a square centred at (x, y) for each y in ``ys``."""
    shapes = (
        f"{x - size / 2:.1f} {y - size / 2:.2f} {size:.1f} {size:.1f} re f" for y in ys
    )
    return _compress_commands([f"{_format_rgb(color)} rg", *shapes])


def document(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Stream a PDF from ``Page.parts`` and any extra parts, holding one in memory at a time."""
    header = b"%PDF-1.4\n"
    xref = [b"0000000000 65535 f \n"]
    yield header
    offset = len(header)
    for object_id, definition in enumerate(_pdf_objects(parts), start=1):
        chunk = b"%d 0 obj\n%b\nendobj\n" % (object_id, definition)
        xref.append(b"%010d 00000 n \n" % offset)
        offset += len(chunk)
        yield chunk
    yield b"xref\n0 %d\n%b" % (len(xref), b"".join(xref))
    yield b"trailer\n<< /Size %d /Root %d 0 R >>\n" % (len(xref), len(xref) - 1)
    yield b"startxref\n%d\n%%%%EOF\n" % offset


def _pdf_objects(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the content streams, followed by the font, page, page tree and catalog objects."""
    page_size, n_streams = next(parts), 0
    for n_streams, stream in enumerate(parts, start=1):
        yield b"<< /Length %d /Filter /FlateDecode >>\nstream\n%b\nendstream" % (
            len(stream),
            stream,
        )
    font_id = n_streams + 1
    page_id = n_streams + 2
    tree_id = n_streams + 3
    content_refs = b" ".join(b"%d 0 R" % object_id for object_id in range(1, font_id))
    yield b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
    yield (
        b"<< /Type /Page /Parent %d 0 R /MediaBox [0 0 %b] /Contents [%b]"
        b" /Resources << /Font << /F %d 0 R >> >> >>"
        % (tree_id, page_size, content_refs, font_id)
    )
    yield b"<< /Type /Pages /Kids [%d 0 R] /Count 1 >>" % page_id
    yield b"<< /Type /Catalog /Pages %d 0 R >>" % tree_id


def _compress_commands(commands: Iterable[str]) -> bytes:
    return zlib.compress("".join(f"{command}\n" for command in commands).encode())


def _format_rgb(color: Color) -> str:
    return "{:.3f} {:.3f} {:.3f}".format(*color)


def _encode_text(text: str) -> bytes:
    """Encode as cp1252 for the built-in font, escaping unsupported characters as code points."""
    return text.encode("cp1252", errors="backslashreplace")
