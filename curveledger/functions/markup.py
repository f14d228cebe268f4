"""Column expressions for rendering HTML and SVG."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    transform,
)

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def escaped(value: Column | str) -> Column:
    """HTML-escape a value for use in an element or attribute. Null is rendered as a dash."""
    text = coalesce(
        (col(value) if isinstance(value, str) else value).cast("string"), lit("–")
    )
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def each(items: Column | str, render: Callable[[Column], Column]) -> Column:
    """Render each array element and concatenate the results. Returns an empty string for a null array."""
    return concat_ws("", transform(items, render))


def table(title: str, items_col: str, headings: dict[str, str]) -> Column:
    """Render an array of structs as a titled HTML table. ``headings`` maps the displayed fields to their headings."""
    header_cells = "".join(f"<th>{heading}</th>" for heading in headings.values())
    row_template = "<tr>" + "<td>%s</td>" * len(headings) + "</tr>"
    body = each(
        items_col,
        lambda item: format_string(
            row_template, *[escaped(item[field]) for field in headings]
        ),
    )
    return concat(
        lit(f"<h2>{title}</h2><table><tr>{header_cells}</tr>"), body, lit("</table>")
    )
