"""Price responses captured from the marketplaces, parsed into observation points.

Each marketplace answers in one of a few declared JSON layouts.  A layout
matches a response when its path holds a non-empty array of objects and every
element parses; one bad element rejects the layout and the next is tried.
Steam pages that match no JSON layout may instead embed the series in the
HTML as a ``var line1 = [...];`` script array.

Layout elements are typed as rows and regrouped per response, the first
matching layout is kept, and points are exploded at the end.  No response body
crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.values import (
    currency_value,
    inline_number,
    inline_timestamp,
    price_value,
    raw,
    timestamp_of_unit,
    volume_value,
)
from marketlake.schemas import POINT_COLUMNS


@dataclass(frozen=True)
class Layout:
    """One accepted JSON layout: where the rows are and how to read them."""

    path: str
    timestamp_field: str = "timestamp"
    unit: str = "seconds"
    price_field: str = "price"
    volume_field: str | None = "volume"
    currency_field: str | None = "currency"


@dataclass(frozen=True)
class SourceProfile:
    """How one marketplace's responses are read."""

    layouts: tuple[Layout, ...]
    default_currency: str = "USD"
    inline_fallback: bool = False


# Accepted layouts of each marketplace, in the order they are tried.
PROFILES: dict[str, SourceProfile] = {
    "steam": SourceProfile(
        layouts=(Layout("prices", unit="auto"), Layout("history", unit="auto")),
        inline_fallback=True,
    ),
    "steamdt": SourceProfile(layouts=(Layout("data.history", unit="auto"), Layout("history", unit="auto"))),
    "buff163": SourceProfile(
        layouts=(Layout("data.items", unit="milliseconds"), Layout("items", unit="milliseconds")),
        default_currency="CNY",
    ),
    "csmoney": SourceProfile(
        layouts=(Layout("history", unit="milliseconds"), Layout("data.history", unit="milliseconds")),
    ),
    "csfloat": SourceProfile(
        layouts=(
            Layout("data", timestamp_field="created_at", unit="iso", volume_field=None, currency_field=None),
            Layout("data", unit="seconds"),
            Layout("history", unit="seconds"),
        ),
    ),
}

_LINE1 = r"(?U)var\s+line1\s*=\s*(\[[\s\S]*?\]);"


def inline_points(text: Column) -> Column:
    """Points of the ``var line1 = [...]`` series embedded in an HTML page (null if unusable).

    Elements that are not arrays of at least three items are skipped; any
    unreadable value among the usable elements, or no usable element,
    rejects the page.  Volumes are rounded half to even.
    """
    found = F.regexp_extract(text, _LINE1, 1)
    arr = F.try_variant_get(F.try_parse_json(F.when(F.length(found) > 0, found)), "$", "array<variant>")
    rows = F.filter(
        F.transform(arr, lambda e: F.try_variant_get(e, "$", "array<variant>")),
        lambda r: F.coalesce(F.size(r) >= 3, F.lit(False)),
    )
    raws = F.transform(
        rows, lambda r, i: F.struct(i.alias("position"), raw(r[0]).alias("t"), raw(r[1]).alias("p"), raw(r[2]).alias("v"))
    )
    parsed = F.transform(
        raws,
        lambda b: F.struct(
            b["position"].alias("position"),
            inline_timestamp(b["t"]["j"], b["t"]["s"]).alias("timestamp_utc"),
            inline_number(b["p"]["j"], b["p"]["s"]).alias("price"),
            F.bround(inline_number(b["v"]["j"], b["v"]["s"]), 0).try_cast("bigint").alias("volume"),
            F.lit("USD").alias("currency"),
        ),
    )
    ok = (F.size(parsed) > 0) & F.forall(
        parsed, lambda p: p["timestamp_utc"].isNotNull() & p["price"].isNotNull() & p["volume"].isNotNull()
    )
    return F.when(F.coalesce(ok, F.lit(False)), parsed)


def explode_points(parsed: DataFrame, column: str = "points") -> DataFrame:
    """One row per point of the given points column."""
    rows = parsed.select("response_id", "run_id", "source", "item_id", F.explode(column).alias("p"))
    return rows.select(
        "response_id",
        "run_id",
        "source",
        "item_id",
        F.col("p.position").alias("position"),
        F.col("p.timestamp_utc").alias("timestamp_utc"),
        F.col("p.price").alias("price"),
        F.col("p.volume").alias("volume"),
        F.col("p.currency").alias("currency"),
    ).select(*POINT_COLUMNS)


def extract_json_points(responses: DataFrame) -> DataFrame:
    """Points of responses that match one of their source's JSON layouts."""
    return explode_points(parse_responses(responses), "json_points")


def extract_inline_points(responses: DataFrame) -> DataFrame:
    """Points of steam pages' embedded ``line1`` series: one projection, no shuffle."""
    pages = responses.where((F.col("source") == "steam") & (F.col("status_code") < 400))
    return explode_points(pages.withColumn("points", inline_points(F.make_valid_utf8(F.col("body").cast("string")))))


def ingest_responses(responses: DataFrame) -> DataFrame:
    """Points of every response: JSON layouts, with steam's embedded series as fallback."""
    return explode_points(parse_responses(responses), "points")


# Element-wise parsing -------------------------------------------------------
#
# Higher-order functions, as above, are evaluated without generated code, which
# takes several times as long for whole responses.  So every layout array is
# exploded into element rows, and each element is typed with ordinary
# (compiled) column expressions.  The parser regroups the elements by response: a
# layout matches when it has elements and all of them parsed.  A group is
# one response, so its size is bounded by one captured body.

_RESPONSE_KEEP: tuple[str, ...] = ("run_id", "source", "item_id", "attempt", "url", "status_code", "captured_at")


def _layout_param(source: Column, slot: Column, pick, default):
    """A per-(source, slot) value of the profiles as a CASE expression."""
    expr = None
    for name, profile in PROFILES.items():
        for k, layout in enumerate(profile.layouts):
            cond = (source == name) & (slot == k)
            value = F.lit(pick(layout, profile))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(default))


def _slot_arrays(source: Column, doc: Column) -> list[Column]:
    slots = max(len(p.layouts) for p in PROFILES.values())
    out = []
    for k in range(slots):
        expr = None
        for name, profile in PROFILES.items():
            if k >= len(profile.layouts):
                continue
            arr = F.try_variant_get(doc, f"$.{profile.layouts[k].path}", "array<variant>")
            expr = F.when(source == name, arr) if expr is None else expr.when(source == name, arr)
        out.append(expr)
    return out


def _typed_elements(rows: DataFrame) -> DataFrame:
    """Type each exploded element under its (source, slot) layout; add ``ok``."""
    source, slot, e = F.col("source"), F.col("slot"), F.col("element")
    uses_created = _layout_param(source, slot, lambda lay, p: lay.timestamp_field == "created_at", False)
    unit = _layout_param(source, slot, lambda lay, p: lay.unit, "seconds")
    has_volume = _layout_param(source, slot, lambda lay, p: lay.volume_field is not None, False)
    has_currency = _layout_param(source, slot, lambda lay, p: lay.currency_field is not None, False)
    default_currency = _layout_param(source, slot, lambda lay, p: p.default_currency, "USD")

    def get(key: str) -> Column:
        return F.try_variant_get(e, f"$['{key}']", "variant")

    obj = F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
    df = rows.select(
        "*",
        obj.alias("_obj"),
        F.when(uses_created, raw(get("created_at"))).otherwise(raw(get("timestamp"))).alias("_t"),
        raw(get("price")).alias("_p"),
        F.when(has_volume, raw(get("volume"))).alias("_v"),
        F.when(has_currency, raw(get("currency"))).alias("_c"),
        unit.alias("_unit"),
        default_currency.alias("_default_currency"),
    )
    ts = timestamp_of_unit(F.col("_t.j"), F.col("_t.s"), F.col("_unit"))
    vol = volume_value(F.col("_v.j"), F.col("_v.s"))
    df = df.select(
        "*",
        ts.alias("timestamp_utc"),
        price_value(F.col("_p.j"), F.col("_p.s")).alias("price"),
        vol.alias("_vol"),
        currency_value(F.col("_c.j"), F.col("_c.s"), F.col("_default_currency")).alias("currency"),
    )
    ok = (
        F.col("_obj")
        & F.col("timestamp_utc").isNotNull()
        & F.col("price").isNotNull()
        & ~(F.col("_vol.present") & F.col("_vol.value").isNull())
    )
    return df.withColumn("ok", F.coalesce(ok, F.lit(False)))


INLINE_SOURCES: tuple[str, ...] = tuple(name for name, profile in PROFILES.items() if profile.inline_fallback)
LAYOUT_SLOTS = range(max(len(profile.layouts) for profile in PROFILES.values()))


def _element_rows(responses: DataFrame, inline: Callable[[Column], Column]) -> DataFrame:
    """A typed row for each element of each layout (``slot``), and one (slot -1) with what ``inline`` makes of the embedded series."""
    ok_status = F.col("status_code") < 400
    text = F.col("body").cast("string")
    pre = responses.select(
        "response_id",
        *_RESPONSE_KEEP,
        F.when(ok_status & F.is_valid_utf8(text), F.try_parse_json(text)).alias("_doc"),
        F.when(ok_status & F.col("source").isin(*INLINE_SOURCES), inline_points(F.make_valid_utf8(text))).alias("_inline"),
    )
    pre = pre.withColumn("_inline", inline(F.col("_inline")))
    arrays = _slot_arrays(F.col("source"), F.col("_doc"))
    entries = [
        F.struct(F.lit(-1).alias("slot"), F.lit(None).cast("array<variant>").alias("arr"), F.col("_inline").alias("inline"))
    ] + [
        F.struct(F.lit(k).alias("slot"), arr.alias("arr"), F.lit(None).cast(pre.schema["_inline"].dataType).alias("inline"))
        for k, arr in enumerate(arrays)
    ]
    per_slot = pre.select("response_id", *_RESPONSE_KEEP, F.explode(F.array(*entries)).alias("_s"))
    rows = per_slot.select(
        "response_id",
        *_RESPONSE_KEEP,
        F.col("_s.slot").alias("slot"),
        F.col("_s.inline").alias("_inline"),
        F.posexplode_outer("_s.arr").alias("position", "element"),
    )
    return _typed_elements(rows)


def _reading_slot(source: Column, slot: Column, element: Column) -> Column:
    """The layout that reads an element: of those with its path, the first whose time field it has, else the last."""
    chosen = slot
    for name, profile in PROFILES.items():
        paths = [layout.path for layout in profile.layouts]
        for path in {p for p in paths if paths.count(p) > 1}:
            first, *others = [k for k, p in enumerate(paths) if p == path]
            own = F.lit([first, *others][-1])
            for k in reversed([first, *others][:-1]):
                time = F.to_json(F.try_variant_get(element, f"$['{profile.layouts[k].timestamp_field}']", "variant"))
                own = F.when(time != "null", F.lit(k)).otherwise(own)
            chosen = F.when((source == name) & (slot == first), own).otherwise(chosen)
    return chosen


def normalize_observations(responses: DataFrame) -> DataFrame:
    """Every element at every declared path, typed, with the first unreadable field named.

    Unlike the layout match, one bad element does not reject its neighbours:
    each element gets its own ``error`` (``timestamp``, ``price``, ``volume``
    or ``not_an_object``; null when all fields read).  When several layouts
    share a path, an element is read by the first one whose time field it
    has.
    """
    source, slot, text = F.col("source"), F.col("slot"), F.col("body").cast("string")
    docs = responses.where(F.col("status_code") < 400).select(
        "response_id", "source", F.when(F.is_valid_utf8(text), F.try_parse_json(text)).alias("_doc")
    )
    arrays = [F.struct(F.lit(k).alias("slot"), arr.alias("arr")) for k, arr in enumerate(_slot_arrays(source, F.col("_doc")))]
    at_slots = docs.select("response_id", "source", F.explode(F.array(*arrays)).alias("_s")).select("response_id", "source", "_s.slot", "_s.arr")
    path = _layout_param(source, slot, lambda lay, p: lay.path, None)
    again = _layout_param(source, slot, lambda lay, p: lay.path in [x.path for x in p.layouts[: p.layouts.index(lay)]], False)
    elements = at_slots.where(~again).select("response_id", "source", "slot", path.alias("path"), F.posexplode("arr").alias("position", "element"))
    typed = _typed_elements(elements.withColumn("slot", _reading_slot(source, slot, F.col("element"))))
    volume = F.col("_vol.value")
    error = (
        F.when(~F.col("_obj"), F.lit("not_an_object"))
        .when(F.col("timestamp_utc").isNull(), F.lit("timestamp"))
        .when(F.col("price").isNull(), F.lit("price"))
        .when(F.col("_vol.present") & volume.isNull(), F.lit("volume"))
    )
    values = {"timestamp_utc": F.col("timestamp_utc"), "price": F.col("price"), "volume": volume, "currency": F.col("currency")}
    return typed.select(
        "response_id", "source", "path", "position", *[F.when(F.col("_obj"), v).alias(c) for c, v in values.items()], error.alias("error")
    )


def summarize_responses(responses: DataFrame, usable: Callable[[Column], Column]) -> DataFrame:
    """How many points each response gives, without gathering them.

    Adds ``parsed_count`` (points of the layout or series used), ``point_count``
    (those whose price is ``usable``), ``first_point_at`` and ``last_point_at``.
    The layouts count as in :func:`parse_responses`, but each response is summed up
    in a few numbers, so that elements are neither sorted nor kept.
    """

    def counted(points: Column) -> Column:
        kept = F.filter(points, lambda p: usable(p["price"]))
        return F.struct(
            F.size(points).cast("long").alias("parsed"), F.size(kept).cast("long").alias("kept"),
            F.array_min(kept["timestamp_utc"]).alias("first"), F.array_max(kept["timestamp_utc"]).alias("last"),
        )

    typed = _element_rows(responses, lambda points: F.when(points.isNotNull(), counted(points)))
    inline = F.col("_inline")
    aggs = [F.max(inline["parsed"]).alias("parsed_i"), F.max(inline["kept"]).alias("kept_i"), F.max(inline["first"]).alias("first_i"), F.max(inline["last"]).alias("last_i")]
    for k in LAYOUT_SLOTS:
        here = (F.col("slot") == k) & F.col("element").isNotNull()
        kept = here & usable(F.col("price"))
        at = F.when(kept, F.col("timestamp_utc"))
        aggs += [
            F.count_if(here).alias(f"parsed_{k}"), F.count_if(here & ~F.col("ok")).alias(f"bad_{k}"), F.count_if(kept).alias(f"kept_{k}"),
            F.min(at).alias(f"first_{k}"), F.max(at).alias(f"last_{k}"),
        ]
    found = typed.groupBy("response_id", *_RESPONSE_KEEP).agg(*aggs)

    def used(name: str) -> Column:
        value = F.when(F.lit(False), F.col(f"{name}_i"))
        for k in LAYOUT_SLOTS:
            value = value.when((F.col(f"parsed_{k}") > 0) & (F.col(f"bad_{k}") == 0), F.col(f"{name}_{k}"))
        return value.otherwise(F.col(f"{name}_i"))

    return found.select(
        "response_id", *_RESPONSE_KEEP, F.coalesce(used("parsed"), F.lit(0)).alias("parsed_count"), F.coalesce(used("kept"), F.lit(0)).alias("point_count"),
        used("first").alias("first_point_at"), used("last").alias("last_point_at"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``json_points``, ``inline_points`` and ``points`` (the points used) to each response.

    ``json_points`` come from the first matching JSON layout of the source
    (status below 400, valid UTF-8 JSON body); ``inline_points`` from the
    embedded series of steam pages (status below 400); ``points`` are the
    JSON points, falling back to the embedded series for steam.  Layout
    elements are typed as rows and regrouped per response (one exchange
    keyed by response id, moving element values but never bodies).  Keeps
    response_id, run_id, source, item_id, attempt, url, status_code and
    captured_at.
    """
    typed = _element_rows(responses, lambda points: points)
    point = F.struct(
        F.col("position").cast("int").alias("position"),
        F.col("timestamp_utc").alias("timestamp_utc"),
        F.col("price").alias("price"),
        F.col("_vol.value").alias("volume"),
        F.col("currency").alias("currency"),
    )
    aggs = [F.first("_inline", ignorenulls=True).alias("inline_points")]
    for k in LAYOUT_SLOTS:
        here = (F.col("slot") == k) & F.col("element").isNotNull()
        aggs += [
            F.count_if(here).alias(f"_n{k}"),
            F.coalesce(F.bool_and(F.when(here, F.col("ok"))), F.lit(True)).alias(f"_ok{k}"),
            F.sort_array(F.collect_list(F.when(here, point))).alias(f"_pts{k}"),
        ]
    grouped = typed.groupBy("response_id", *_RESPONSE_KEEP).agg(*aggs)
    chosen = None
    for k in LAYOUT_SLOTS:
        matched =(F.col(f"_n{k}") > 0) & F.col(f"_ok{k}")
        value = F.col(f"_pts{k}")
        chosen = F.when(matched, value) if chosen is None else chosen.when(matched, value)
    out = grouped.withColumn("json_points", chosen)
    out = out.withColumn(
        "points",
        F.coalesce("json_points", "inline_points"),
    )
    return out.select("response_id", *_RESPONSE_KEEP, "json_points", "inline_points", "points")
