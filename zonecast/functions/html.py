"""The bulletin's HTML template, rendered as a column expression."""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.text import replace_each

# HTML entities. The ampersand comes first so that the others are not escaped twice.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


@dataclass(frozen=True)
class Template:
    """A bulletin's markup: a header, one section per row with `{column}` placeholders, and a footer.

    Values are inserted unescaped unless `escape` is set. A null value propagates to its section
    and the whole document unless `blank_nulls` is set.
    """

    header: str = "<div><h1>Morning bulletin</h1>"
    section: str = (
        "<h2>{label} - {city}</h2><p>{country}</p><p>{summary}</p><p>{trivia}</p>"
        "<p>{conditions} ({temp_c} C)</p>"
        '<img src="{image_url}" alt="{city}"><a href="{video_url}">video</a><hr>'
    )
    footer: str = "</div>"
    escape: bool = False
    blank_nulls: bool = False

    def __post_init__(self) -> None:
        if not all(
            fragment.endswith(">")
            for fragment in (self.header, self.section, self.footer)
        ):
            raise ValueError("header, section and footer must each end with a tag")

    @property
    def fields(self) -> list[str]:
        """The distinct column names referenced by the section template."""
        return list(
            dict.fromkeys(
                name for _, name, _, _ in Formatter().parse(self.section) if name
            )
        )

    def render(self) -> Column:
        """Return an expression that renders each row as an HTML section."""
        parts = []
        for markup, name, _, _ in Formatter().parse(self.section):
            parts.append(F.lit(markup))
            if name:
                parts.append(self._value(name))
        return F.concat(*parts)

    def _value(self, name: str) -> Column:
        value = F.col(name).cast("string")
        if self.escape:
            value = replace_each(value, _ENTITIES)
        return F.coalesce(value, F.lit("")) if self.blank_nulls else value


DEFAULT_TEMPLATE = Template()
SAFE_TEMPLATE = Template(escape=True, blank_nulls=True)
