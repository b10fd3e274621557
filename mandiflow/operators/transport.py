"""Shipment economics: validation, profit, board prices, routes and alternative markets.

A shipment is one transport-calculator form: crop, origin, destination (a
"Market, State" label) and four amounts typed as text. Geocoder hits
(``places``) and router replies (``routes``) are dimension tables, so the
whole shipments table is priced in a few joins instead of one remote call per
row.

Alternative markets are ranked on the board *before* they meet the
shipments: the ranked table holds at most ``k`` rows per commodity (or
commodity and state), so the join with shipments fans out by at most ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions import PLAIN_NUMBER, plain_number, strip
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.operators.quotes import clean_prices, market_label, newest_snapshot, request_state
from mandiflow.operators.rankings import top_k
from mandiflow.session import checkpointed

AMOUNTS = ("quantity", "price", "distance", "rate_per_km")
DEFAULT_RATE_PER_KM = 25.0
OPPORTUNITY_K = 5


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _bad(c: Column) -> Column:
    return ~_blank(c) & ~strip(c).rlike(PLAIN_NUMBER)


def split_market_labels(shipments: DataFrame) -> DataFrame:
    """Add ``dest_state`` (text after the last comma, stripped, upper-cased; '' without a comma)
    and ``short_market`` (text before the first comma)."""
    d = F.col("destination")
    dest_state = F.when(d.contains(","), F.upper(strip(F.substring_index(d, ",", -1)))).otherwise(
        F.when(d.isNotNull(), F.lit(""))
    )
    return shipments.withColumn("dest_state", dest_state).withColumn("short_market", F.substring_index(d, ",", 1))


def validate_shipments(shipments: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reason``: bad or negative amounts, or a missing crop, origin or destination.

    Blank amounts are valid here; they take defaults when priced.
    """
    reason = F.lit(None).cast("string")
    rules = []
    for a in AMOUNTS:
        rules.append((_bad(F.col(a)), f"bad_{a}"))
    for a in AMOUNTS:
        rules.append((F.coalesce(plain_number(F.col(a)) < 0, F.lit(False)), f"negative_{a}"))
    for c in ("crop", "origin", "destination"):
        rules.append((_blank(F.col(c)), f"missing_{c}"))
    for cond, name in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return shipments.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def parse_amounts(shipments: DataFrame) -> DataFrame:
    """Keep shipments whose amounts are blank or parse, with numbers and defaults applied.

    Blank quantity, price and distance are 0; a blank rate is 25 while an
    explicit 0 stays 0. Negative amounts are kept. ``price_given`` and
    ``distance_given`` tell a typed amount from a blank one.
    """
    ok = F.lit(True)
    for a in AMOUNTS:
        ok = ok & ~_bad(F.col(a))
    parsed = shipments.where(ok)
    return (
        parsed.withColumn("price_given", ~_blank(F.col("price")))
        .withColumn("distance_given", ~_blank(F.col("distance")))
        .withColumn("quantity_n", F.coalesce(plain_number(F.col("quantity")), F.lit(0.0)))
        .withColumn("price_n", F.coalesce(plain_number(F.col("price")), F.lit(0.0)))
        .withColumn("distance_n", F.coalesce(plain_number(F.col("distance")), F.lit(0.0)))
        .withColumn("rate_n", F.coalesce(plain_number(F.col("rate_per_km")), F.lit(DEFAULT_RATE_PER_KM)))
    )


def profit_columns(quantity: Column, price: Column, distance: Column, rate: Column) -> dict:
    """Cost of one trip, revenue, net and per-quintal figures. Cost ignores quantity."""
    cost = distance * rate
    gross = quantity * price
    net = gross - cost
    return {
        "transport_cost": cost,
        "gross_revenue": gross,
        "net_revenue": net,
        "profit_per_qtl": F.when(quantity > 0, net / quantity).otherwise(F.lit(0.0)),
        "unit_price": F.try_divide(gross, F.nullif(quantity, F.lit(0.0))),
    }


def shipment_profit(shipments: DataFrame) -> DataFrame:
    """Transport cost, gross and net revenue and profit per quintal of every parseable shipment."""
    p = parse_amounts(shipments)
    cols = profit_columns(F.col("quantity_n"), F.col("price_n"), F.col("distance_n"), F.col("rate_n"))
    return p.select(
        "shipment_id",
        F.col("quantity_n").alias("quantity"),
        F.col("price_n").alias("price"),
        F.col("distance_n").alias("distance"),
        F.col("rate_n").alias("rate_per_km"),
        *[v.alias(k) for k, v in cols.items()],
    )


def newest_board(quotes: DataFrame) -> DataFrame:
    """Quotes of the largest snapshot, priced and labelled for the transport form."""
    q = clean_prices(newest_snapshot(quotes))
    return q.withColumn("market_label", market_label(F.col("market"), F.col("state")))


def board_price_lookup(quotes: DataFrame) -> DataFrame:
    """(commodity, market_label) → price on the newest board, the last listed row winning."""
    return newest_board(quotes).groupBy("commodity", "market_label").agg(F.max_by("price", "row_ord").alias("price"))


def autofill_price(shipments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``filled_price`` and ``source``: the typed price, else a non-zero newest board price.

    A looked-up 0 (an unreadable board price) counts as absent.
    """
    lookup = board_price_lookup(quotes).select(
        F.col("commodity").alias("crop"), F.col("market_label").alias("destination"), F.col("price").alias("_lookup")
    )
    joined = shipments.join(lookup, ["crop", "destination"], "left")
    given = ~_blank(F.col("price"))
    looked = F.nullif(F.col("_lookup"), F.lit(0.0))
    return joined.withColumn(
        "filled_price", F.when(given, plain_number(F.col("price"))).otherwise(looked)
    ).withColumn(
        "source", F.when(given, F.lit("given")).when(looked.isNotNull(), F.lit("lookup"))
    ).drop("_lookup")


def first_hits(places: DataFrame) -> DataFrame:
    """One (lat, lon) per place name: its lowest-ranked geocoder hit."""
    return places.groupBy("place").agg(F.min_by(F.struct("lat", "lon"), "hit_rank").alias("hit")).select(
        "place", F.col("hit.lat").alias("lat"), F.col("hit.lon").alias("lon")
    )


def attach_coordinates(shipments: DataFrame, places: DataFrame) -> DataFrame:
    """Add origin and destination coordinates from each name's first geocoder hit."""
    hits = bounded_broadcast(first_hits(places), bound_by=places)
    o = hits.select(F.col("place").alias("origin"), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"))
    d = hits.select(F.col("place").alias("destination"), F.col("lat").alias("dest_lat"),
                    F.col("lon").alias("dest_lon"))
    return shipments.join(o, "origin", "left").join(d, "destination", "left")


def first_routes(routes: DataFrame) -> DataFrame:
    """One distance per directed (origin, destination): that of the lowest-ranked route.

    A plain aggregate with a map-side partial step; repeated identical rows collapse.
    """
    return routes.groupBy("origin", "destination").agg(F.min_by("distance_m", "route_rank").alias("distance_m"))


def attach_route(trips: DataFrame, places: DataFrame, routes: DataFrame, origin: str, destination: str) -> DataFrame:
    """Add ``route_status`` and ``distance_m`` for the directed pair (``origin``, ``destination``).

    Status, first matching: origin_not_found, destination_not_found, no_route, ok.
    """
    names = bounded_broadcast(places.select("place").distinct(), bound_by=places)
    o = names.select(F.col("place").alias("_o"), F.lit(True).alias("_o_found"))
    d = names.select(F.col("place").alias("_d"), F.lit(True).alias("_d_found"))
    r = first_routes(routes).select(F.col("origin").alias("_o"), F.col("destination").alias("_d"), "distance_m",
                                    F.lit(True).alias("_r_found"))
    t = trips.withColumn("_o", F.col(origin)).withColumn("_d", F.col(destination))
    joined = t.join(o, "_o", "left").join(d, "_d", "left").join(r, ["_o", "_d"], "left")
    status = (
        F.when(F.col("_o_found").isNull(), F.lit("origin_not_found"))
        .when(F.col("_d_found").isNull(), F.lit("destination_not_found"))
        .when(F.col("_r_found").isNull(), F.lit("no_route"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("route_status", status).withColumn(
        "distance_m", F.when(F.col("route_status") == "ok", F.col("distance_m"))
    ).drop("_o", "_d", "_o_found", "_d_found", "_r_found")


def attach_route_distance(shipments: DataFrame, places: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``route_status``, ``km`` and ``km_1dp`` (metres/100 rounded half away from zero, over 10)."""
    t = attach_route(shipments, places, routes, "origin", "destination")
    return t.withColumn("km", F.col("distance_m") / 1000).withColumn(
        "km_1dp", F.round(F.col("distance_m") / 100, 0) / 10
    )


def _state_leaders(quotes: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-paying rows of the newest board for each commodity and state, stored once.

    The nationally best are among them, so both scopes start from this table
    and the board itself is ranked only once.
    """
    board = newest_board(quotes).withColumn("state_key", request_state(F.col("state")))
    ranked = top_k(board, ["commodity", "state_key"], k, highest=True)
    return checkpointed(ranked.select("commodity", "state_key", "rank", "market_label", "price", "row_ord"))


def _alternatives(shipments: DataFrame, leaders: DataFrame, scope: str, k: int) -> DataFrame:
    p = parse_amounts(shipments)
    if scope == "state":
        p, keys, ranked = split_market_labels(p), {"crop": "commodity", "dest_state": "state_key"}, leaders
    else:
        keys, ranked = {"crop": "commodity"}, top_k(leaders.drop("rank"), ["commodity"], k, highest=True)
    ranked = bounded_broadcast(ranked.select(*keys.values(), "rank", "market_label", F.col("price").alias("board_price")))
    return p.join(ranked, [p[ours] == ranked[theirs] for ours, theirs in keys.items()]).select(
        "shipment_id",
        "rank",
        "market_label",
        F.col("board_price").alias("price"),
        (F.col("quantity_n") * F.col("board_price")).alias("gross_revenue"),
        F.col("rate_n").alias("rate_per_km"),
        "origin",
    )


def opportunities(shipments: DataFrame, quotes: DataFrame, scope: str, k: int = OPPORTUNITY_K) -> DataFrame:
    """The ``k`` best-paying newest-board markets for each parseable shipment's crop.

    ``scope`` is ``national`` or ``state`` (inside the destination's state).
    Ranking is by price alone; distance and net revenue do not reorder it.
    """
    return _alternatives(shipments, _state_leaders(quotes, k), scope, k)


def national_opportunities(shipments: DataFrame, quotes: DataFrame, k: int = OPPORTUNITY_K) -> DataFrame:
    """The five best-paying newest-board markets for each shipment's crop nationally."""
    return opportunities(shipments, quotes, "national", k).drop("origin")


def state_opportunities(shipments: DataFrame, quotes: DataFrame, k: int = OPPORTUNITY_K) -> DataFrame:
    """The five best-paying newest-board markets for each shipment's crop in the destination's state."""
    return opportunities(shipments, quotes, "state", k).drop("origin")


def opportunity_net_revenue(
    shipments: DataFrame, quotes: DataFrame, places: DataFrame, routes: DataFrame, k: int = OPPORTUNITY_K
) -> DataFrame:
    """Whole-rupee cost and net revenue of every alternative market, staged as the calculator rounds.

    km is rounded to a whole number first, then the cost, then gross minus
    that cost; halves go away from zero. Alternatives without a route keep
    their row with NULL figures.
    """
    leaders = _state_leaders(quotes, k)
    opps = _alternatives(shipments, leaders, "national", k).withColumn("scope", F.lit("national")).unionByName(
        _alternatives(shipments, leaders, "state", k).withColumn("scope", F.lit("state"))
    )
    routed = attach_route(opps, places, routes, "origin", "market_label")
    km = F.round(F.col("distance_m") / 1000, 0)
    cost = F.round(km * F.col("rate_per_km"), 0)
    net = F.round(F.col("gross_revenue") - cost, 0)
    return routed.select(
        "shipment_id", "scope", "rank", "market_label", "route_status", km.alias("km"),
        cost.alias("transport_cost"), net.alias("net_revenue"), (net > 0).alias("is_profitable"), "gross_revenue",
    )


def best_net_market(shipments: DataFrame, quotes: DataFrame, places: DataFrame, routes: DataFrame) -> DataFrame:
    """The reachable market that leaves each parseable shipment the most after transport, among all that quote its crop.

    Shipments of one crop from one origin choose among the same markets, so
    these are gathered once for each such pair. A market that is no nearer than
    another and pays no more can never be the best; few are left without those,
    and only they meet the shipments. (For a negative quantity low prices count
    as better, and for a negative rate only markets equally far are compared.)
    Costs are rounded as in ``opportunity_net_revenue``; ties go to the nearer
    market, then to the row listed first.
    """
    pair = ["crop", "origin", "_sells", "_pays"]
    p = parse_amounts(shipments).withColumns({"_sells": F.col("quantity_n") >= 0, "_pays": F.col("rate_n") >= 0})
    known = bounded_broadcast(places.select("place").distinct(), bound_by=places)
    reached = (first_routes(routes).join(known.withColumnRenamed("place", "origin"), "origin", "left_semi")
               .join(known.withColumnRenamed("place", "destination"), "destination", "left_semi")
               .select("origin", F.col("destination").alias("market_label"), F.round(F.col("distance_m") / 1000, 0).alias("km")))
    board = newest_board(quotes).select(F.col("commodity").alias("crop"), "market_label", "price", "row_ord")
    offers = p.select(*pair).distinct().join(reached, "origin").join(board, ["crop", "market_label"])

    nearer = Window.partitionBy(*pair, F.when(~F.col("_pays"), F.col("km"))).orderBy("km", "row_ord").rowsBetween(Window.unboundedPreceding, -1)
    worth = F.when(F.col("_sells"), F.col("price")).otherwise(-F.col("price"))
    offers = (offers.withColumns({"candidates": F.count("*").over(Window.partitionBy(*pair)), "_beaten": F.max(worth).over(nearer)})
              .where(F.col("_beaten").isNull() | (worth > F.col("_beaten"))))

    cost = F.round(F.col("km") * F.col("rate_n"), 0)
    net = F.round(F.col("quantity_n") * F.col("price") - cost, 0)
    options = p.select("shipment_id", "quantity_n", "rate_n", *pair).join(offers, pair, "left")
    best = F.min(F.when(F.col("km").isNotNull(), F.struct(
        (-net).alias("loss"), "km", "row_ord", "market_label", "price", cost.alias("transport_cost"), net.alias("net_revenue")))).alias("best")
    return options.groupBy("shipment_id").agg(F.coalesce(F.max("candidates"), F.lit(0)).alias("candidates"), best).select(
        "shipment_id", "candidates", *(F.col(f"best.{c}").alias(c) for c in ("market_label", "price", "km", "transport_cost", "net_revenue")))


def opportunity_money_text(opps: DataFrame) -> DataFrame:
    """Rupee texts: gross (half-even whole, ungrouped), cost and net (Indian grouping), gross in thousands."""
    from mandiflow.operators.money import money_text

    return opps.select(
        "shipment_id", "scope", "rank",
        money_text(F.col("gross_revenue"), "fixed0").alias("gross_text"),
        money_text(F.col("transport_cost"), "indian").alias("cost_text"),
        money_text(F.col("net_revenue"), "indian").alias("net_text"),
        money_text(F.col("gross_revenue"), "thousands").alias("gross_k"),
    )


def transport_trip_report(shipments: DataFrame, quotes: DataFrame, places: DataFrame, routes: DataFrame) -> DataFrame:
    """The chosen trip of every parseable shipment: board-filled price, routed distance and profit."""
    p = parse_amounts(shipments)
    filled = autofill_price(p, quotes)
    routed = attach_route_distance(filled, places, routes)
    price = F.coalesce(F.col("filled_price"), F.lit(0.0))
    distance = F.when(F.col("distance_given"), F.col("distance_n")).when(
        F.col("route_status") == "ok", F.col("km_1dp")
    ).otherwise(F.lit(0.0))
    shaped = routed.select("shipment_id", "destination", price.alias("price"), distance.alias("distance"),
                           "route_status", "quantity_n", "rate_n")
    cols = profit_columns(F.col("quantity_n"), F.col("price"), F.col("distance"), F.col("rate_n"))
    return shaped.select(
        "shipment_id", "price", "distance", "route_status",
        *[cols[c].alias(c) for c in ("transport_cost", "gross_revenue", "net_revenue", "profit_per_qtl")],
        "destination",
    )


def transport_report(shipments: DataFrame, quotes: DataFrame, places: DataFrame, routes: DataFrame) -> DataFrame:
    """The chosen market (rank 0) beside the national and in-state alternatives of every shipment."""
    trip = transport_trip_report(shipments, quotes, places, routes).select(
        "shipment_id", F.lit("chosen").alias("scope"), F.lit(0).alias("rank"),
        F.col("destination").alias("market_label"), F.col("distance").alias("km"), "transport_cost",
        "gross_revenue", "net_revenue", "route_status",
    )
    alts = opportunity_net_revenue(shipments, quotes, places, routes).select(
        "shipment_id", "scope", "rank", "market_label", "km", "transport_cost", "gross_revenue", "net_revenue",
        "route_status",
    )
    return trip.unionByName(alts)
