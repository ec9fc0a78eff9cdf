"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A classifier prices each block as content and
as boilerplate; the prices are the capacities from the source and to the sink.
Edges between neighbouring blocks, stronger the closer they stand in the
document tree, make it costly to tear apart what belongs together.  The maximum
flow finds the cheapest labelling: blocks still reachable from the source are
the main text.  As blocks form a row, two passes over it find that flow.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrun.llm.batches import slices
from millrun.llm.markup import Block, blocks

OUTSIDE = {"nav", "footer", "aside", "form", "menu", "select", "dialog", "button", "fieldset", "head"}
INSIDE = {"article", "main"}
#: What class names say of these is true of the page ("has-comments", "no-sidebar"), not of what they hold.
WHOLE = {"html", "body", *INSIDE}
#: Class names that tell a state or a topic, not a role.
STATE = re.compile(r"(?:^|(?<=\s))(?:has|is|no|with|without|tag|category|topic|js|hide|show)-\S+")
LABELLED_OUTSIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?"
    r"|pagination|popup|promo|recommended|related|replies|search|share|sharing|sidebar|signup|social|sponsored"
    r"|subscribe|tags|toolbar|widget)(?:$|[\s_-])")
LABELLED_INSIDE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])")


def weighed(context: tuple[float, float], tag: str, labels: str) -> tuple[float, float]:
    """Evidence for content and for boilerplate from the elements around a block; inner ones outweigh outer ones."""
    content, noise = context
    labels = "" if tag in WHOLE else STATE.sub("", labels)
    if tag in OUTSIDE or labels and LABELLED_OUTSIDE.search(labels) or tag == "header" and not content:
        return 0.0, min(noise, 32.0) + 8.0
    if tag in INSIDE:
        return min(content, 32.0) + 8.0, noise
    return content + 3.0 * bool(labels and content < 8 and LABELLED_INSIDE.search(labels)), noise


def prices(block: Block) -> tuple[float, float]:
    """Cost of giving the block up as boilerplate, and of keeping it as content."""
    content, noise = block.context
    words = block.text.count(" ") + 1
    return (content + min(words, 40) / 10 + (block.text[-1] in ".!?:;\"'”»…"),
            noise + 0.2 + 5.3 * min(1.0, block.linked / len(block.text)))


def nearness(one: Block, two: Block) -> float:
    """Weight of the edge between neighbours: 2 for siblings, less with every element between them."""
    return 2.0 / max(1, one.depth + two.depth - 2 * two.shared - 1)


def source_side(costs: list[tuple[float, float]], edges: list[float]) -> list[bool]:
    """Minimum cut of a row of nodes: which stay with the source.

    What a node gets from the source and cannot pass to the sink flows on to
    the next one, as far as the edge carries it; a lack is passed on alike.
    Seen from the end of the row, a node stays with the source if it has more
    than what its neighbour's side can take from it.
    """
    left, carried = [], 0.0
    for (gain, loss), edge in zip(costs, [*edges, 0.0]):
        left.append(gain - loss + carried)
        carried = max(-edge, min(edge, left[-1]))
    kept = [False] * len(costs)
    for k in range(len(costs) - 1, -1, -1):
        edge = edges[k] if k < len(edges) else 0.0
        kept[k] = left[k] > (-edge if k < len(edges) and kept[k + 1] else edge) + 1e-9
    return kept


def main_blocks(page: str) -> list[str]:
    """Text of the blocks labelled as content, in page order."""
    found = blocks(page, weighed, (0.0, 0.0))
    kept = source_side([prices(b) for b in found], [nearness(a, b) for a, b in zip(found, found[1:])])
    return [b.text for b, keep in zip(found, kept) if keep]


def main_text(pages: DataFrame, keep=("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of each page with ``text``, its main text (one line per block, empty if none).

    A null page counts as empty.  A ``keep`` column named ``text`` is replaced.
    """
    carried = [c for c in dict.fromkeys(keep) if c != "text"]
    frame = pages.select(*dict.fromkeys([*carried, "html"]))
    schema = T.StructType([*(f for f in frame.schema if f.name in carried), T.StructField("text", T.StringType())])

    def run(batches):
        for batch in slices(batches, "html"):
            texts = ["\n".join(main_blocks(x.as_py() or "")) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(texts, pa.string())],
                                             [*carried, "text"])

    return frame.mapInArrow(run, schema)
