"""Main text extraction from web pages, based on text density per line.

Once the markup is stripped, an article is a run of text-heavy lines, while the surrounding
boilerplate leaves blank lines and links. Density is the sum of text lengths over a sliding window
of lines. The article is a run whose density reaches a threshold, and ends where it drops to zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.llm.batches import apply_text_udf
from gondola.llm.frames import with_struct_fields
from gondola.llm.html_lines import CONTAINER_TAGS, Element, Line, extract_page_lines

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MIN_UNLINKED_SHARE = 0.3
HEADLINE_BONUS = 4
PARAGRAPH_BOX_LINES = 2


def extract_main_text(
    pages: DataFrame, window: int = 3, min_density: int = 80
) -> DataFrame:
    """Add `text` (the article extracted from the full `html`, one line per block) and `n_chars`.

    `window` is the number of lines summed, and `min_density` is the sum an article must reach. A
    page that never reaches it falls back to its own peak density, so short articles are not lost.

    Rows are processed independently and all are preserved, including duplicates. Existing columns
    with those names are overwritten. Null, empty and textless pages give an empty string. Malformed
    HTML is parsed on a best-effort basis. Ties go to the earlier run. Empty input returns no rows.
    """

    def extract_batch(htmls: list[str]) -> dict:
        texts = [extract_article_text(html, window, min_density) for html in htmls]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages, apply_text_udf(extract_batch, "text string, n_chars long", col("html"))
    )


def extract_article_text(html: str, window: int = 3, min_density: int = 80) -> str:
    """Return the text of the highest-scoring run, its headline and any continuation runs."""
    runs = list(
        _iter_text_runs(_insert_layout_gaps(extract_page_lines(html), window), window)
    )
    if not runs:
        return ""
    # Prefer runs marked up as an article, unless the page's headline and its text are elsewhere.
    article_runs = [run for run in runs if run.lines[0].holder.article]
    article_has_headline = any(
        line.holder.tag == "h1" for run in article_runs for line in run.lines
    )
    is_teaser = not article_has_headline and any(run.has_headline() for run in runs)
    candidates = article_runs if article_runs and not is_teaser else runs
    threshold = min(min_density, max(run.peak for run in candidates))
    eligible_runs = (
        run for run in candidates if run.peak >= threshold or run.has_headline()
    )
    best_run = max(eligible_runs, key=Run.strength)

    content_roots = {_get_content_root(line) for line in best_run.lines}
    signatures = _repeatable_container_signatures(best_run)
    selected_lines = []
    for run, next_run in zip(runs, [*runs[1:], None]):
        is_continuation = any(
            _get_content_root(line) in content_roots
            or _sibling_signature(_get_container(line)) in signatures
            for line in run.lines
        )
        is_headline = next_run is best_run and run.lines[0].holder.tag == "h1"
        if is_continuation or (is_headline and not best_run.has_headline()):
            selected_lines += run.lines
    return "\n".join(line.text for line in selected_lines)


@dataclass(eq=False)
class Run:
    """Consecutive lines over which the density stays above zero, with their peak density."""

    lines: list[Line]
    peak: int

    def has_headline(self) -> bool:
        return any(line.holder.tag == "h1" for line in self.lines[:-1])

    def strength(self) -> int:
        return sum(map(_line_weight, self.lines)) * (
            HEADLINE_BONUS if self.has_headline() else 1
        )


def _insert_layout_gaps(lines: list[Line], window: int) -> list[Line | None]:
    """Insert blank lines (None) at container boundaries.

    Entering or leaving one nested container adds a gap smaller than the window. Moving to any other
    container, or across an article element's boundary, adds a full window, which ends the run.
    """
    result: list[Line | None] = lines[:1]
    for prev_line, line in zip(lines, lines[1:]):
        prev_container = _get_container(prev_line)
        container = _get_container(line)
        if prev_line.holder.article is not line.holder.article:
            gap = window
        elif prev_container is container or _sibling_signature(
            prev_line.holder
        ) == _sibling_signature(line.holder):
            gap = 0
        else:
            is_nested = (
                prev_container
                and container
                and (prev_container.box is container or container.box is prev_container)
            )
            gap = window - 1 if is_nested else window
        result += [None] * gap + [line]
    return result


def _iter_text_runs(lines: list[Line | None], window: int) -> Iterator[Run]:
    padded = [None] * (window - 1) + lines + [None] * (window - 1)
    prefix_sums = [0, *accumulate(_line_weight(line) if line else 0 for line in padded)]
    densities = [high - low for low, high in zip(prefix_sums, prefix_sums[window:])]
    for has_text, group in groupby(
        range(len(densities)), key=lambda i: densities[i] > 0
    ):
        if has_text:
            indices = list(group)
            run_lines = padded[indices[0] + window - 1 : indices[-1] + 1]
            yield Run(
                [line for line in run_lines if line], max(densities[i] for i in indices)
            )


def _line_weight(line: Line) -> int:
    """Return the length of a line's non-link text, or 0 if the line is mostly links.

    Headings and paragraphs inside an article element count in full.
    """
    element = line.holder
    if element.article and (element.tag in HEADINGS or element.tag == "p"):
        return len(line.text)
    return line.unlinked if line.unlinked >= MIN_UNLINKED_SHARE * len(line.text) else 0


def _get_container(line: Line) -> Element | None:
    return line.holder if line.holder.tag in CONTAINER_TAGS else line.holder.box


def _get_content_root(line: Line) -> Element | None:
    return line.holder.article or _get_container(line)


def _sibling_signature(element: Element | None) -> tuple | None:
    """Return a key shared by elements with the same parent container, tag and label."""
    return element and (element.box, element.tag, element.label)


def _repeatable_container_signatures(run: Run) -> set[tuple]:
    """Return signatures of the run's containers that may repeat in an article, such as sections.

    Containers with the headline, and unlabelled ones with many lines, are assumed to hold the whole
    article and are excluded.
    """
    line_counts = Counter(
        _get_container(line) for line in run.lines if not line.holder.article
    )
    headline_containers = {
        _get_container(line) for line in run.lines if line.holder.tag == "h1"
    }
    return {
        _sibling_signature(container)
        for container, n_lines in line_counts.items()
        if container
        and container not in headline_containers
        and (container.label or n_lines <= PARAGRAPH_BOX_LINES)
    }
