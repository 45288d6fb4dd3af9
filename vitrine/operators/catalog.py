"""Catalog operators: from spreadsheet rows to products, kits and edges.

A kit row's composition cell lists comma-separated tokens ``[quantity ]sku``,
e.g. ``2 SR101, CR205``.  Every complete product is also a one-item kit.  The
catalog does not grow with order volume (thousands of rows), yet everything
here is plain DataFrame code, so it runs the same on any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import char_length, remove_blanks, strip

CATALOG_COLUMNS = ["sheet_rank", "row_no", "sku", "name", "kit_composition"]
TOKEN_COLUMNS = ["sheet_rank", "row_no", "token_pos", "kit_sku", "token"]
EDGE_COLUMNS = ["sheet_rank", "row_no", "token_pos", "kit_sku", "product_sku", "quantity"]

# Integer text accepted as a component quantity (sign optional).
QUANTITY_TEXT = r"^[+-]?[0-9]+$"
ALL_DIGITS = r"^[0-9]+$"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def drop_incomplete_products(products: DataFrame) -> DataFrame:
    """Product rows with both a SKU and a name (blank-only cells count)."""
    return products.filter(_present(F.col("sku")) & _present(F.col("name"))).select(
        "row_no", "sku", "name"
    )


def products_as_unit_kits(complete_products: DataFrame) -> DataFrame:
    """Each complete product as a kit holding one unit of itself."""
    return complete_products.select(
        "row_no", "sku", "name", F.concat(F.lit("1 "), F.col("sku")).alias("kit_composition")
    )


def union_kit_catalog(kit_rows: DataFrame, unit_kits: DataFrame) -> DataFrame:
    """Kit-tab rows (sheet_rank 1) then unit kits (sheet_rank 2), duplicates kept."""
    kits = kit_rows.select(
        F.lit(1).alias("sheet_rank"), "row_no", "sku", "name", "kit_composition"
    )
    units = unit_kits.select(
        F.lit(2).alias("sheet_rank"), "row_no", "sku", "name", "kit_composition"
    )
    return kits.unionByName(units)


@dataclass
class Parsed:
    rows: DataFrame
    rejects: DataFrame


def _item(*cols: str) -> Column:
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def explode_composition(catalog: DataFrame) -> Parsed:
    """One row per non-empty stripped token of each composition cell.

    ``token_pos`` counts every comma-separated piece from 0, empty ones
    included.  Empty pieces and null cells are reported in ``rejects``
    (``reason`` 'empty_token' or 'null_cell', ``item`` 'rank:row[:pos]').
    """
    pieces = catalog.select(
        "sheet_rank",
        "row_no",
        F.col("sku").alias("kit_sku"),
        F.posexplode_outer(F.split(strip(F.col("kit_composition")), ",")).alias(
            "token_pos", "piece"
        ),
    ).withColumn("token", strip(F.col("piece")))
    tokens = pieces.filter(F.col("token") != "").select(*TOKEN_COLUMNS)
    empty = pieces.filter(F.col("token") == "").select(
        F.lit("empty_token").alias("reason"), _item("sheet_rank", "row_no", "token_pos").alias("item")
    )
    null_cells = pieces.filter(F.col("piece").isNull()).select(
        F.lit("null_cell").alias("reason"), _item("sheet_rank", "row_no").alias("item")
    )
    return Parsed(rows=tokens, rejects=empty.unionByName(null_cells))


def _token_parts(token: Column) -> tuple[Column, Column, Column]:
    has_blank = F.instr(token, " ") > 0
    left = F.substring_index(token, " ", 1)
    right = F.substr(token, F.instr(token, " ") + 1)
    return has_blank, left, right


def parse_kit_components(tokens: DataFrame) -> Parsed:
    """Tokens -> (product_sku, quantity) edges; unreadable tokens rejected.

    With a blank the part before the first blank is the quantity (an INT with
    optional sign) and the rest, blanks removed, the SKU.  Without a blank the
    token is the SKU with quantity 1, unless it is all digits.
    """
    token = F.col("token")
    has_blank, left, right = _token_parts(token)
    quantity = F.when(
        has_blank, F.when(left.rlike(QUANTITY_TEXT), left.try_cast("int"))
    ).otherwise(F.when(~token.rlike(ALL_DIGITS), F.lit(1)))
    sku = F.when(has_blank, remove_blanks(right)).otherwise(token)
    parsed = tokens.select("*", quantity.alias("quantity"), sku.alias("product_sku"))
    rows = parsed.filter(F.col("quantity").isNotNull()).select(*EDGE_COLUMNS)
    rejects = parsed.filter(F.col("quantity").isNull()).select(
        *TOKEN_COLUMNS,
        F.lit("unreadable_token").alias("reason"),
        _item("sheet_rank", "row_no", "token_pos").alias("item"),
    )
    return Parsed(rows=rows, rejects=rejects)


def component_skus(tokens: DataFrame) -> Parsed:
    """Distinct SKU halves of the tokens; all-digit tokens are reported."""
    token = F.col("token")
    has_blank, _, right = _token_parts(token)
    all_digits = ~has_blank & token.rlike(ALL_DIGITS)
    sku = F.when(has_blank, remove_blanks(right)).otherwise(token)
    skus = tokens.filter(~all_digits).select(sku.alias("sku")).distinct()
    rejects = tokens.filter(all_digits).select(
        *TOKEN_COLUMNS,
        F.lit("all_digit_token").alias("reason"),
        _item("sheet_rank", "row_no", "token_pos").alias("item"),
    )
    return Parsed(rows=skus, rejects=rejects)


def candidate_skus(catalog: DataFrame) -> DataFrame:
    """Distinct SKUs by the simple cell rule.

    Strip the cell, remove every blank, split at commas, drop pieces of two
    characters or fewer, and drop one leading digit.  So '10 AB1' gives
    '0AB1' and '1 A' gives nothing.
    """
    pieces = catalog.select(
        F.explode(F.split(remove_blanks(strip(F.col("kit_composition"))), ",")).alias("p")
    )
    return (
        pieces.filter(char_length(F.col("p")) > 2)
        .select(F.regexp_replace("p", r"^[0-9]", "").alias("sku"))
        .distinct()
    )


def attach_product_names(candidates: DataFrame, complete_products: DataFrame) -> DataFrame:
    """Left-join candidates to complete products on the exact SKU, then strip it."""
    named = candidates.join(complete_products.select("sku", "name"), "sku", "left")
    return named.select(strip(F.col("sku")).alias("sku"), "name")


def reconcile_product_skus(named: DataFrame, components: DataFrame) -> DataFrame:
    """Named candidates plus nameless component SKUs they missed."""
    missed = components.select("sku").join(named.select("sku"), "sku", "left_anti")
    return named.select("sku", "name").unionByName(
        missed.select("sku", F.lit(None).cast("string").alias("name"))
    )


def distinct_skus(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Each SKU found by either rule, flagged by the rules that found it."""
    a = candidates.select("sku", F.lit(True).alias("in_candidates"))
    b = components.select("sku", F.lit(True).alias("in_components"))
    return a.join(b, "sku", "full_outer").select(
        "sku",
        F.coalesce("in_candidates", F.lit(False)).alias("in_candidates"),
        F.coalesce("in_components", F.lit(False)).alias("in_components"),
    )


def drop_null_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges with a component SKU, dropped edges)."""
    has_sku = _present(F.col("product_sku"))
    return edges.filter(has_sku), edges.filter(~has_sku)


def check_unique_keys(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Catalog rows whose SKU repeats an earlier row's or a stored kit's.

    Returns the flagged row's (sheet_rank, row_no, sku) and the first holder's
    (first_sheet_rank, first_row_no), null when the holder is a stored kit.
    """
    firsts = (
        catalog.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min(F.struct("sheet_rank", "row_no")).alias("_first"))
    )
    stored_keys = stored.select("sku", F.lit(True).alias("_stored")).distinct()
    rows = catalog.filter(F.col("sku").isNotNull()).join(firsts, "sku").join(
        stored_keys, "sku", "left"
    )
    is_first = (F.col("_first.sheet_rank") == F.col("sheet_rank")) & (
        F.col("_first.row_no") == F.col("row_no")
    )
    flagged = rows.filter(F.col("_stored").isNotNull() | ~is_first)
    return flagged.select(
        "sheet_rank",
        "row_no",
        "sku",
        F.when(F.col("_stored").isNull(), F.col("_first.sheet_rank")).alias("first_sheet_rank"),
        F.when(F.col("_stored").isNull(), F.col("_first.row_no")).alias("first_row_no"),
    )
