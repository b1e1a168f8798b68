"""Main text of web pages, by comparing the pages of a site.

The pages of a host are merged into one style tree. A branch that looks the
same and says the same on every page belongs to the template; the article
differs from page to page. The importance of a branch is the entropy of its
layouts and of its contents over the host's pages, from 0 (always the same) to
1 (always different), and branches of low importance are removed from each page.

What HTML itself declares to lie beside the main text (navigation, footers,
forms, hidden parts) goes first, and an ``article`` or ``main`` element, where a
page has one, holds all of its main text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.html_blocks import Page, hash_text, hashed
from pnlcube.llm.text import in_batches, stored

# Share of the contents' entropy in the importance of a branch; the rest is that of its layouts.
CONTENT_SHARE = 0.9
LEAST_IMPORTANCE = 0.3
# Different pages of a host that must have a branch before it can count as part of the template.
LEAST_PAGES = 3
# A branch with more than this share of a page's main text is the article, whatever else has it.
LARGEST_SHARE = 0.5
# Outside articles, a branch whose text is mostly links is a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8

BRANCHES = pa.schema([("host", pa.string()), ("branch", pa.int64()), ("page", pa.int64()), ("content", pa.int64()), ("layout", pa.int64()), ("share", pa.float64())])
TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


def main_runs(page: Page) -> tuple[list, list[int]]:
    """Runs of a page that may be main text, and for every node whether it may be removed (1), may not (0) or is gone (-1)."""
    inside = page.kept()
    if any(inside[r.node] > 0 and not r.text.isspace() for r in page.runs):
        runs = [r for r in page.runs if inside[r.node] > 0]
        return runs, [-1 if x <= 0 else int(x != i) for i, x in enumerate(inside)]
    chars, linked, links = ([0] * len(page.nodes) for _ in range(3))
    for r in page.runs:
        size = len(r.text.strip())
        chars[r.node] += size
        linked[r.node] += size * r.linked
        links[r.node] += r.linked and size > 0
    for i in range(len(page.nodes) - 1, 0, -1):
        for total in (chars, linked, links):
            total[page.nodes[i].parent] += total[i]
    state = [0]
    for i, node in enumerate(page.nodes[1:], 1):
        menu = links[i] >= MENU_LINKS and linked[i] >= MENU_SHARE * chars[i]
        state.append(-1 if inside[i] < 0 or state[node.parent] < 0 or menu else 1)
    return [r for r in page.runs if state[r.node] >= 0], state


def _branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content and layout of every branch that may be removed; equal pages of a host have the same ``page``."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = Page(html)
            runs, state = main_runs(page)
            if 1 not in state:
                continue
            texts: list[list[str]] = [[] for _ in page.nodes]
            for r in runs:
                node = r.node
                texts[node].append(" ".join(r.text.split()))
            own = ["".join(t) for t in texts]
            sizes, content = [len(t) for t in own], [hash_text(t) if t else 0 for t in own]
            for i in range(len(own) - 1, 0, -1):
                parent = page.nodes[i].parent
                if content[i]:
                    content[parent] = hashed(content[parent], content[i])
                sizes[parent] += sizes[i]
            for i, node in enumerate(page.nodes):
                if state[i] == 1 and sizes[i]:
                    rows.append((host, node.key, content[0], content[i], node.shape, sizes[i] / sizes[0]))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * len(BRANCHES)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, BRANCHES, strict=True)], schema=BRANCHES)


def template_branches(pages: DataFrame) -> DataFrame:
    """``host, branches``: the branches of low importance of every host (``pages`` has ``host`` and ``html``)."""
    found = in_batches(pages.where("host != ''").select("host", "html"), _branches, BRANCHES)
    # Copies of a page say nothing about the template and count once.
    once = found.groupBy("host", "branch", "page").agg(F.min("content").alias("content"), F.min("layout").alias("layout"), F.max("share").alias("share"))
    seen = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("content", "layout")])).alias("seen")
    values = once.select("host", "branch", "share", seen).groupBy("host", "branch", "seen").agg(F.count(F.lit(1)).alias("n"), F.sum("share").alias("share"))
    n = F.sum("n")
    entropy = F.when(n > 1, 1 - F.sum(F.col("n") * F.log("n")) / (n * F.log(n))).otherwise(1.0)
    kinds = values.groupBy("host", "branch", F.col("seen.kind").alias("kind")).agg(n.alias("pages"), entropy.alias("entropy"), (F.sum("share") / n).alias("share"))
    weight = F.when(F.col("kind") == "content", CONTENT_SHARE).otherwise(1 - CONTENT_SHARE)
    branches = kinds.groupBy("host", "branch").agg(F.max("pages").alias("pages"), F.max("share").alias("share"), F.sum(weight * F.col("entropy")).alias("importance"))
    low = branches.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE) & (F.col("share") <= LARGEST_SHARE))
    return low.groupBy("host").agg(F.collect_set("branch").alias("branches"))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, removed in zip(batch.column("html").to_pylist(), batch.column("branches").to_pylist(), strict=True):
            page = Page(html)
            runs, state = main_runs(page)
            if removed:
                low = set(removed)
                for i, node in enumerate(page.nodes):
                    if state[i] == 1 and node.key in low or i and state[node.parent] == -2:
                        state[i] = -2
            blocks: dict[int, list[str]] = {}
            for r in runs:
                if state[r.node] >= 0:
                    blocks.setdefault(r.block, []).append(r.text)
            texts = (" ".join("".join(parts).split()) for parts in blocks.values())
            out.append("\n\n".join(t for t in texts if t))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], schema=TEXTS)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page (``page_id``, ``url``, ``html``).

    ``text`` holds the blocks of the main text in page order with an empty line
    between them, white space inside a block turned into single spaces and
    character references decoded. A null or empty page, or one without main
    text, has an empty ``text``. Pages whose ``url`` is null or has no host are
    compared with no others. Repeated rows each give a row; copies of a page
    count once for the template. Other columns are ignored; an empty table gives
    no rows.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = stored(template_branches(pages), "template-branches")
    return in_batches(pages.join(templates, "host", "left").select("page_id", "url", "html", "branches"), _texts, TEXTS).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
