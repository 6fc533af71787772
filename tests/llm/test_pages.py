"""Layout of tables, forms and hidden parts, on pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from avis.llm.html_text import visible_text


def test_cells_keep_their_lines():
    page = ("<table><tr><td><h2>Head</h2><p>one<p>two<ul><li>x<li>y</ul><td>side<br>below</table>after")
    assert visible_text(page) == "\n".join(
        ["Head  side", "      below", "one", "", "two", "", "- x", "- y", "", "after"])


def test_spans_leave_columns_in_line():
    page = ("<table><tr><th colspan=2>Name and first name<th>Born<tr><td>Doe<td>Jo<td rowspan=2>1990"
            "<tr><td>Roe<td>Max<tr><td>Poe<td>Al<td>1991</table>")
    assert visible_text(page) == "\n".join(
        ["Name and first name  Born", "Doe  Jo   1990", "Roe  Max", "Poe  Al   1991"])


@pytest.mark.parametrize("page, text", [
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>", "yes"),
    ("<div style='display:none'>no<p style='visibility: visible'>no</p></div>yes", "yes"),
    ("a <textarea>typed text</textarea>", "a typed text"),
    ("<select><option>red<option>blue</select>", "red\nblue"),
    ("x = <math><mi>a</mi><mo>+</mo><mn>1</mn></math>", "x = a+1"),
    ("<svg><title>no</title><desc>no</desc><text>label</text></svg>", "label"),
])
def test_only_visible_text_shows(page, text):
    assert visible_text(page) == text


def test_output_stays_in_proportion_to_the_page():
    page = "<table><tr><td>" + "w" * 10_000 + "<td>x" + "<tr><td>a<td>b" * 10_000 + "</table>"
    assert len(visible_text(page)) < 4 * len(page)


def test_many_inline_elements_take_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        assert len(visible_text("<b>a</b> " * n)) == 2 * n - 1
        return time.process_time() - start

    seconds(1000)
    assert seconds(200_000) < 30 * max(seconds(20_000), 0.02)
