"""Extract the main text of web pages by classifying their text blocks.

Each page is flattened into blocks. A block's features are its word count and link density and those
of its two neighbours (Kohlschütter, Fankhauser and Nejdl, 2010). A decision tree trained on a
small labelled dataset separates main text from boilerplate. Counts alone cannot distinguish a short
paragraph from an advert or a user comment, so the tree also uses a few flags from the markup.

The tree is evaluated as a column expression over each page's array of blocks, with no shuffle.
"""

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    col,
    get,
    inline,
    isnotnull,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fleetwake.functions.columns import or_zero
from fleetwake.llm.decision_tree import Tree, fit_tree, predict
from fleetwake.llm.frames import let, utf8_bytes
from fleetwake.llm.kernels.markup import extract_text_blocks

MAX_TRAINING_BLOCKS = 100_000
MAX_DEPTH = 8
BLOCK_SEPARATOR = "\n\n"

_MAIN_MARKER = "¶"
_FLAG_FIELDS = ("in_furniture", "in_main", "in_densest", "is_heading")
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {"text": pa.string(), "n_words": pa.int32(), "link_density": pa.float64()}
        | dict.fromkeys(_FLAG_FIELDS, pa.bool_())
    )
)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. A null or empty page, or one without main text, yields an empty
    string. Missing end tags are inferred. The default tree is trained on ``load_example_pages``.
    """
    if tree is None:
        tree = train_block_classifier(load_example_pages(pages.sparkSession))

    def filter_main_blocks(blocks: Column) -> Column:
        return let(
            _has_main(blocks),
            lambda has_main: F.filter(
                blocks, lambda _, i: predict(tree, _build_features(blocks, i, has_main))
            ),
        )

    main_blocks = let(extract_page_blocks("html"), filter_main_blocks)
    return pages.withColumn("text", array_join(main_blocks["text"], BLOCK_SEPARATOR))


def train_block_classifier(
    labelled_pages: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = MAX_DEPTH,
) -> Tree:
    """Fit a decision tree on labelled pages with ``html`` and ``main_text`` columns.

    At most ``max_blocks`` blocks are sampled by hash. Rows with a null in either column are
    ignored, and a tree trained on no blocks classifies everything as main text.
    """
    pages = labelled_pages.where(isnotnull("main_text")).select(
        extract_page_blocks("html").alias("blocks"),
        split("main_text", BLOCK_SEPARATOR).alias("wanted"),
    )
    blocks = col("blocks")

    def build_example(block: Column, index: Column) -> Column:
        features = _build_features(blocks, index, col("has_main"))
        return struct(
            xxhash64(block, index).alias("draw"),
            array_contains("wanted", block["text"]).alias("is_main"),
            *(value.alias(name) for name, value in features.items()),
        )

    examples = pages.withColumn("has_main", _has_main(blocks))
    examples = examples.select(inline(transform(blocks, build_example)))
    sample = (
        examples.orderBy("draw").limit(max_blocks).drop("draw").toArrow().to_pandas()
    )
    labels = sample.pop("is_main").to_numpy(bool)
    return fit_tree(sample, labels, max_depth)


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the small labelled ``(html, main_text)`` dataset bundled with the library."""
    source = Path(__file__).with_name("labelled_pages.txt").read_text(encoding="utf-8")
    rows = []
    for annotated in re.sub("(?m)^#.*", "", source).strip().split("\n\n"):
        texts = (block["text"] for block in extract_text_blocks(annotated))
        main_texts = [
            text.removeprefix(_MAIN_MARKER)
            for text in texts
            if text.startswith(_MAIN_MARKER)
        ]
        rows.append(
            {
                "html": annotated.replace(_MAIN_MARKER, ""),
                "main_text": BLOCK_SEPARATOR.join(main_texts),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def extract_page_blocks(html_col: str) -> Column:
    """Parse an HTML column into an array of visible text blocks per page."""

    def parse_pages(pages: pa.Array) -> pa.Array:
        blocks = (
            extract_text_blocks(page.as_py().decode(errors="replace")) for page in pages
        )
        return pa.array(blocks, _BLOCKS_TYPE)

    return arrow_udf(parse_pages, from_arrow_type(_BLOCKS_TYPE))(utf8_bytes(html_col))


def _has_main(blocks: Column) -> Column:
    return array_contains(blocks["in_main"], True)


def _build_features(
    blocks: Column, index: Column, has_main: Column
) -> dict[str, Column]:
    block = blocks[index]
    context = {
        "": block,
        "previous_": get(blocks, index - 1),
        "next_": get(blocks, index + 1),
    }
    features = {flag: block[flag] for flag in _FLAG_FIELDS}
    features["outside_main"] = has_main & ~block["in_main"]
    for prefix, neighbour in context.items():
        for feature in ("in_densest", "link_density", "n_words"):
            features[prefix + feature] = or_zero(neighbour[feature].cast("double"))
    return {name: value.cast("double") for name, value in features.items()}
