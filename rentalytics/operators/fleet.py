"""Vendors, their cars, listing periods and subscriptions.

In these reports a NULL row_status counts as live, unlike the revenue reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, is_live_or_unknown, word_is
from ..settings import VENDOR_ROLE
from .combine import left_lookup, side_by_side

LISTING_COLUMNS = ["id", "start_listing_date", "end_listing_date", "is_cancelled", "created_on",
                   "row_status"]
SUBSCRIPTION_COLUMNS = ["id", "status", "amount", "start_date", "end_date", "row_status"]
CAR_COLUMNS = ["car_id", "car_row_status", "vehicle_number", "car_brand_id", "car_model_id"]


def live_vendors(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Live users joined to each of their live vendor-role grants (k grants, k rows)."""
    people = users.filter(is_live_or_unknown("row_status")).select(
        F.col("id").alias("vendor_id"),
        F.coalesce(F.col("name"), F.concat(F.lit("Vendor #"), F.col("id").cast("string"))).alias("vendor_name"),
        F.col("name").alias("raw_name"),
        F.col("phone_number").alias("vendor_phone_number"))
    grants = user_roles.filter((F.col("role_id") == VENDOR_ROLE) & is_live_or_unknown("row_status")).select(
        F.col("user_id").alias("vendor_id"))
    return people.join(grants, "vendor_id", "inner")


def vendor_fleet(users: DataFrame, user_roles: DataFrame, vendor_cars: DataFrame,
                 keep_raw_name: bool = False) -> DataFrame:
    """Live vendors with all their cars (deleted ones too); a vendor with no car keeps one row.

    Written as an inner join plus the vendors without cars, rather than a left join,
    so that adaptive execution may split a vendor that owns a large share of the cars.
    """
    vendors = live_vendors(users, user_roles)
    cars = vendor_cars.filter(F.col("vendor_id").isNotNull()).select(
        "vendor_id", F.col("id").alias("car_id"), F.col("row_status").alias("car_row_status"),
        "vehicle_number", "car_brand_id", "car_model_id")
    with_cars = vendors.join(cars, "vendor_id", "inner")
    without = vendors.join(cars.select("vendor_id").distinct(), "vendor_id", "left_anti")
    for c, dtype in (("car_id", "bigint"), ("car_row_status", "int"), ("vehicle_number", "string"),
                     ("car_brand_id", "bigint"), ("car_model_id", "bigint")):
        without = without.withColumn(c, F.lit(None).cast(dtype))
    cols = ["vendor_id", "vendor_name", "vendor_phone_number", *CAR_COLUMNS]
    if keep_raw_name:
        cols.insert(2, "raw_name")
    return with_cars.select(*cols).unionByName(without.select(*cols))


def listing_history_counts(vendor_car_listings: DataFrame) -> DataFrame:
    """Listing periods per car, deleted and cancelled ones included."""
    return (vendor_car_listings.filter(F.col("vendor_car_id").isNotNull())
            .groupBy("vendor_car_id").agg(F.count("*").alias("listing_history_count")))


def best_listing(vendor_car_listings: DataFrame, as_of) -> DataFrame:
    """One listing per car: a current one first, then the most recent by end, start, creation.

    Ranking keys, best first: current (live, uncancelled, ending after as_of); having a
    start or end date; coalesce(end, start, created) descending with NULLs last; id
    descending. The pick is a max over a struct of those keys, so it is a plain
    aggregate with map-side reduction.
    """
    day = as_date(as_of)
    end = F.col("end_listing_date")
    current = (is_live_or_unknown("row_status") & is_live_or_unknown("is_cancelled")
               & end.isNotNull() & (F.to_date(end) > F.lit(day)))
    dated = F.col("start_listing_date").isNotNull() | end.isNotNull()
    recency = F.coalesce(end, F.col("start_listing_date"), F.col("created_on"))
    ranked = vendor_car_listings.filter(F.col("vendor_car_id").isNotNull()).groupBy("vendor_car_id").agg(
        F.max(F.struct(current.cast("int").alias("k1"), dated.cast("int").alias("k2"),
                       recency.alias("k3"), *[F.col(c) for c in LISTING_COLUMNS])).alias("b"))
    return ranked.select("vendor_car_id", *[F.col(f"b.{c}").alias(c) for c in LISTING_COLUMNS])


def latest_subscription(subscriptions: DataFrame) -> DataFrame:
    """Per vendor, the subscription with the greatest end date, ties to the highest id.

    A NULL end wins only when every end is NULL (NULL is the smallest struct field).
    Status and row_status play no part.
    """
    best = subscriptions.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.max(F.struct(F.col("end_date").alias("k1"), *[F.col(c) for c in SUBSCRIPTION_COLUMNS])).alias("b"))
    return best.select("vendor_id", *[F.col(f"b.{c}").alias(c) for c in SUBSCRIPTION_COLUMNS])


def listing_is_active(car_row_status, listing_id, end, listing_row_status, is_cancelled, as_of):
    """Active only if a listing exists, car and listing are live, it is not cancelled
    and its end day is after as_of; a listing ending on as_of is Inactive."""
    ok = (listing_id.isNotNull() & end.isNotNull() & is_live_or_unknown(car_row_status)
          & is_live_or_unknown(listing_row_status) & is_live_or_unknown(is_cancelled)
          & (F.to_date(end) > F.lit(as_date(as_of))))
    return F.when(ok, "Active").otherwise("Inactive")


def subscription_is_active(sub_id, end, row_status, status, as_of):
    """Active if it exists, is live, is not INACTIVE and ends on or after as_of."""
    not_inactive = F.coalesce(~word_is(status, "INACTIVE"), F.lit(True))
    ok = (sub_id.isNotNull() & end.isNotNull() & is_live_or_unknown(row_status) & not_inactive
          & (F.to_date(end) >= F.lit(as_date(as_of))))
    return F.when(ok, "Active").otherwise("Inactive")


def car_listing_status(vendor_cars: DataFrame, vendor_car_listings: DataFrame, as_of) -> DataFrame:
    """Per car: its chosen listing and whether the car is listed on as_of."""
    best = best_listing(vendor_car_listings, as_of).select(
        F.col("vendor_car_id").alias("car_id"), F.col("id").alias("listing_id"),
        "end_listing_date", F.col("row_status").alias("l_row_status"), "is_cancelled")
    cars = vendor_cars.select(F.col("id").alias("car_id"), F.col("row_status").alias("car_row_status"))
    joined = cars.join(best, "car_id", "left")
    return joined.select("car_id", "listing_id", listing_is_active(
        F.col("car_row_status"), F.col("listing_id"), F.col("end_listing_date"),
        F.col("l_row_status"), F.col("is_cancelled"), as_of).alias("listing_status"))


def subscription_date_status(subscriptions: DataFrame, as_of) -> DataFrame:
    """Per vendor: its latest subscription and whether it is current on as_of."""
    latest = latest_subscription(subscriptions)
    return latest.select("vendor_id", F.col("id").alias("subscription_id"), subscription_is_active(
        F.col("id"), F.col("end_date"), F.col("row_status"), F.col("status"), as_of
    ).alias("subscription_date_status"))


VENDOR_LISTING_COLUMNS = [
    "vendor_id", "vendor_name", "vendor_phone_number", "car_id", "car_row_status",
    "vehicle_number", "car_brand_id", "car_model_id", "listing_history_count", "listing_id",
    "listing_start_date", "listing_end_date", "listing_status", "subscription_id",
    "subscription_start_date", "subscription_end_date", "subscription_amount",
    "subscription_status_value", "subscription_date_status",
]


def vendor_listings(t, as_of, ordered: bool = True) -> DataFrame:
    """Per vendor and car: listing history size, chosen listing and latest subscription.

    Every input is reduced to one row per key (car or vendor) before it is joined, so
    no join multiplies rows beyond the vendor-grant and car rows.
    """
    fleet = vendor_fleet(t.users, t.user_roles, t.vendor_cars, keep_raw_name=True)
    counts = listing_history_counts(t.vendor_car_listings).withColumnRenamed("vendor_car_id", "car_id")
    best = best_listing(t.vendor_car_listings, as_of).select(
        F.col("vendor_car_id").alias("car_id"), F.col("id").alias("listing_id"),
        F.col("start_listing_date").alias("listing_start_date"),
        F.col("end_listing_date").alias("listing_end_date"),
        F.col("row_status").alias("l_row_status"), F.col("is_cancelled").alias("l_is_cancelled"))
    subs = latest_subscription(t.subscriptions).select(
        "vendor_id", F.col("id").alias("subscription_id"),
        F.col("start_date").alias("subscription_start_date"),
        F.col("end_date").alias("subscription_end_date"),
        F.col("amount").alias("subscription_amount"),
        F.col("status").alias("subscription_status_value"),
        F.col("row_status").alias("s_row_status"))
    joined = left_lookup(fleet, counts, "car_id", ["vendor_id"])
    joined = left_lookup(joined, best, "car_id", ["vendor_id"])
    joined = joined.join(subs, "vendor_id", "left")
    out = joined.select(
        "vendor_id", "vendor_name", "raw_name", "vendor_phone_number", "car_id", "car_row_status",
        "vehicle_number", "car_brand_id", "car_model_id",
        F.coalesce("listing_history_count", F.lit(0)).cast("bigint").alias("listing_history_count"),
        "listing_id", "listing_start_date", "listing_end_date",
        listing_is_active(F.col("car_row_status"), F.col("listing_id"), F.col("listing_end_date"),
                          F.col("l_row_status"), F.col("l_is_cancelled"), as_of).alias("listing_status"),
        "subscription_id", "subscription_start_date", "subscription_end_date",
        "subscription_amount", "subscription_status_value",
        subscription_is_active(F.col("subscription_id"), F.col("subscription_end_date"),
                               F.col("s_row_status"), F.col("subscription_status_value"),
                               as_of).alias("subscription_date_status"),
    )
    if ordered:
        out = out.orderBy(F.col("raw_name").asc_nulls_first(), "vendor_id",
                          F.col("vehicle_number").asc_nulls_first(), F.col("car_id").asc_nulls_first())
    return out.select(*VENDOR_LISTING_COLUMNS)


def presence_segment() -> F.Column:
    """NoCar (no car), OnboardNotListed (car never listed) or HasCar."""
    return (F.when(F.col("car_id").isNull(), "NoCar")
            .when(F.coalesce(F.col("listing_history_count"), F.lit(0)) == 0, "OnboardNotListed")
            .otherwise("HasCar"))


def car_presence_segments(listings: DataFrame) -> DataFrame:
    """Vendor-listing rows and distinct vendors per presence segment."""
    return listings.groupBy(presence_segment().alias("segment")).agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("vendor_id").cast("bigint").alias("vendors"))


def filter_vendor_listings(listings: DataFrame, segment: str = "HasCar", listing: str | None = None,
                           subscription: str | None = None, search: str | None = None) -> DataFrame:
    """Rows of one presence segment matching optional status filters and a text search.

    The search text joins name, phone and plate with single spaces, skipping NULL and
    empty parts, so a match may span two fields; it ignores case.
    """
    cond = presence_segment() == segment
    if listing:
        cond = cond & (F.col("listing_status") == listing)
    if subscription:
        cond = cond & (F.col("subscription_date_status") == subscription)
    term = (search or "").strip().lower()
    if term:
        text = F.lower(F.concat_ws(" ", *[F.nullif(F.col(c), F.lit(""))
                                          for c in ("vendor_name", "vendor_phone_number", "vehicle_number")]))
        cond = cond & text.contains(F.lit(term))
    return listings.filter(cond).select("vendor_id", "vendor_name", "car_id", "vehicle_number",
                                        "listing_status", "subscription_date_status")


PAUSE_FIELDS = ["id", "listing_id", "start_date", "end_date"]


def live_pauses(pause_listings: DataFrame, as_of) -> DataFrame:
    """Live pauses (NULL row_status counts as live) ending on or after as_of.

    Pauses that have not begun yet are included, and so are pauses of any listing of
    the car; a pause ending on as_of is still active.
    """
    return pause_listings.filter(F.col("vendor_car_id").isNotNull() & is_live_or_unknown("row_status")
                                 & (F.to_date("end_date") >= F.lit(as_date(as_of))))


def active_pauses(vendor_cars: DataFrame, pause_listings: DataFrame, as_of) -> DataFrame:
    """Per car, its active pauses in long form: one row per pause with the car's count.

    Every car appears; a car without active pauses has one row with pause_count 0 and
    no pause. Rows are not gathered into per-car lists, so a car with very many pauses
    never has to fit in one task; sort by (vendor_car_id, pause_id) to read each car's
    list in id order.
    """
    pauses = live_pauses(pause_listings, as_of).select(
        "vendor_car_id", F.col("id").alias("pause_id"), "listing_id",
        F.col("start_date").alias("pause_start_date"), F.col("end_date").alias("pause_end_date"))
    counts = pauses.groupBy("vendor_car_id").agg(F.count("*").alias("pause_count"))
    cars = vendor_cars.select(F.col("id").alias("vendor_car_id")).filter(F.col("vendor_car_id").isNotNull())
    with_pauses = cars.join(counts, "vendor_car_id", "inner").join(pauses, "vendor_car_id", "inner")
    without = cars.join(counts, "vendor_car_id", "left_anti").select(
        "vendor_car_id", F.lit(0).cast("bigint").alias("pause_count"),
        F.lit(None).cast("bigint").alias("pause_id"), F.lit(None).cast("bigint").alias("listing_id"),
        F.lit(None).cast("timestamp_ntz").alias("pause_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("pause_end_date"))
    cols = ["vendor_car_id", "pause_count", "pause_id", "listing_id", "pause_start_date", "pause_end_date"]
    return with_pauses.select(*cols).unionByName(without.select(*cols))


def with_car_names(fleet_rows: DataFrame, car_brands: DataFrame, car_models: DataFrame) -> DataFrame:
    """Add car_name, 'brand model', to rows with catalogue codes; NULL where neither has a name."""
    brands = car_brands.select(F.col("id").alias("car_brand_id"), F.nullif(F.trim("brand"), F.lit("")).alias("brand"))
    models = car_models.select(F.col("id").alias("car_model_id"),
                               F.nullif(F.trim("model_name"), F.lit("")).alias("model_name"))
    named = left_lookup(fleet_rows, brands, "car_brand_id", ["vendor_id", "car_id"])
    named = left_lookup(named, models, "car_model_id", ["vendor_id", "car_id"])
    name = F.nullif(F.concat_ws(" ", "brand", "model_name"), F.lit(""))
    return named.select(*fleet_rows.columns, name.alias("car_name"))


def pause_details(fleet_rows: DataFrame, pause_listings: DataFrame, as_of) -> DataFrame:
    """One row per active pause of a vendor's car, with the vendor's name, the car's pause count
    and a car label: its plate, else its name (where the rows have one), else 'Car'. Flat rows,
    no per-car lists."""
    pauses = live_pauses(pause_listings, as_of).select(
        F.col("vendor_car_id").alias("car_id"), F.col("id").alias("pause_id"), "listing_id",
        F.col("start_date").alias("pause_start_date"), F.col("end_date").alias("pause_end_date"))
    counts = pauses.groupBy("car_id").agg(F.count("*").alias("car_pause_count"))
    name = [F.col("car_name")] if "car_name" in fleet_rows.columns else []
    label = F.coalesce(F.nullif(F.col("vehicle_number"), F.lit("")), *name, F.lit("Car"))
    return (fleet_rows.filter(F.col("car_id").isNotNull()).join(pauses, "car_id", "inner")
            .join(counts, "car_id", "inner")
            .select("vendor_id", "vendor_name", "car_id", label.alias("car_label"),
                    F.col("car_pause_count").cast("bigint").alias("car_pause_count"), "pause_id", "listing_id",
                    "pause_start_date", "pause_end_date"))


def active_fleet(t, as_of) -> DataFrame:
    """One row: cars listed and vendors with a current subscription on as_of."""
    cars = car_listing_status(t.vendor_cars, t.vendor_car_listings, as_of)
    vendors = subscription_date_status(t.subscriptions, as_of)
    return side_by_side(cars.agg(F.count_if(F.col("listing_status") == "Active").alias("active_cars")),
                        vendors.agg(F.count_if(F.col("subscription_date_status") == "Active").alias("active_vendors")))


def _within(periods: DataFrame, first, last, start, end, key: str = "vendor_car_id") -> DataFrame:
    """Per car (or other key) and period, its first and last day between start and end; a missing first day is start."""
    return periods.select(
        key, F.greatest(F.coalesce(first, F.lit(start)), F.lit(start)).alias("first"),
        F.least(last, F.lit(end)).alias("last")).filter(last.isNotNull() & (F.col("first") <= F.col("last")))


def _days_by_month(periods: DataFrame, first, last, start, end) -> DataFrame:
    """Per car, month and period, the days covered as bits (bit 0 is the month's first day)."""
    clipped = _within(periods, first, last, start, end)
    months = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")))
    by_month = clipped.select("*", months.alias("month"))
    before = F.expr("shiftleft(1L, greatest(datediff(first, month), 0)) - 1")
    until = F.expr("shiftleft(1L, day(least(last, last_day(month)))) - 1")
    return by_month.select("vendor_car_id", "month", (until - before).alias("days"))


def monthly_fleet_availability(vendor_cars: DataFrame, vendor_car_listings: DataFrame,
                               pause_listings: DataFrame, start, end) -> DataFrame:
    """Per vendor and month: cars listed, and their days listed, paused and on offer.

    A car's days of a month are the bits of one number. Overlapping periods merge by OR, which
    Spark computes before the shuffle, and no row is made for a single day.
    """
    lo, hi = as_date(start), as_date(end)
    valid = vendor_car_listings.filter(is_live_or_unknown("row_status") & is_live_or_unknown("is_cancelled"))
    listed = _days_by_month(valid, F.to_date("start_listing_date"), F.date_sub(F.to_date("end_listing_date"), 1), lo, hi)
    pauses = pause_listings.filter(is_live_or_unknown("row_status"))
    paused = _days_by_month(pauses, F.to_date("start_date"), F.to_date("end_date"), lo, hi)
    nothing = F.lit(0).cast("bigint")
    days = listed.withColumn("paused", nothing).unionByName(
        paused.select("vendor_car_id", "month", nothing.alias("days"), F.col("days").alias("paused")))
    per_car = days.groupBy("vendor_car_id", "month").agg(F.bit_or("days").alias("days"), F.bit_or("paused").alias("paused"))
    cars = vendor_cars.filter(is_live_or_unknown("row_status")).select(F.col("id").alias("vendor_car_id"), "vendor_id")
    both = F.bit_count(F.col("days").bitwiseAND(F.col("paused")))
    return (per_car.filter(F.col("days") != 0).join(cars, "vendor_car_id").groupBy("vendor_id", "month")
            .agg(F.count("*").alias("cars"), F.sum(F.bit_count("days")).alias("listed_days"), F.sum(both).alias("paused_days"))
            .select("*", (F.col("listed_days") - F.col("paused_days")).alias("offered_days")))


def listing_status_spans(vendor_cars: DataFrame, vendor_car_listings: DataFrame, pause_listings: DataFrame,
                         start, end) -> DataFrame:
    """Per live car, the longest runs of days on which it was 'offered' or 'paused' between two days.

    Every period opens on its first day and closes after its last. The openings and closings of a car are
    summed up per day before the shuffle, so a car with very many periods has no more rows than the range has days;
    running sums over them tell on which days its status changes. Days and periods count as in
    ``monthly_fleet_availability``.
    """
    lo, hi = as_date(start), as_date(end)
    valid = vendor_car_listings.filter(is_live_or_unknown("row_status") & is_live_or_unknown("is_cancelled"))
    listed = _within(valid, F.to_date("start_listing_date"), F.date_sub(F.to_date("end_listing_date"), 1), lo, hi)
    pauses = pause_listings.filter(is_live_or_unknown("row_status"))
    paused = _within(pauses, F.to_date("start_date"), F.to_date("end_date"), lo, hi)
    periods = listed.withColumn("listed", F.lit(1)).withColumn("paused", F.lit(0)).unionByName(
        paused.withColumn("listed", F.lit(0)).withColumn("paused", F.lit(1)))
    turns = periods.select("vendor_car_id", F.inline(F.array(
        F.struct(F.col("first").alias("day"), "listed", "paused"),
        F.struct(F.date_add("last", 1).alias("day"), (-F.col("listed")).alias("listed"), (-F.col("paused")).alias("paused")))))
    turns = turns.groupBy("vendor_car_id", "day").agg(F.sum("listed").alias("listed"), F.sum("paused").alias("paused"))
    by_day = Window.partitionBy("vendor_car_id").orderBy("day")
    is_listed, is_paused = F.sum("listed").over(by_day) > 0, F.sum("paused").over(by_day) > 0
    status = F.when(is_listed & is_paused, "paused").when(is_listed, "offered")
    days = turns.select("vendor_car_id", F.col("day").alias("first_day"), status.alias("status"))
    by_day = Window.partitionBy("vendor_car_id").orderBy("first_day")
    changes = days.withColumn("before", F.lag("status").over(by_day)).filter(~F.col("status").eqNullSafe(F.col("before")))
    spans = changes.withColumn("last_day", F.date_sub(F.lead("first_day").over(by_day), 1)).filter("status is not null")
    cars = vendor_cars.filter(is_live_or_unknown("row_status")).select(F.col("id").alias("vendor_car_id"))
    return spans.join(cars, "vendor_car_id").select(F.col("vendor_car_id").alias("car_id"), "first_day", "last_day", "status")


def _turns(periods: DataFrame, key: str) -> DataFrame:
    """Per key and day, how many more of its periods (``first`` to ``last``) run than on the day before."""
    turns = periods.select(key, F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))))
    return turns.groupBy(key, "day").agg(F.sum("step").alias("step")).filter("step != 0")


def unsubscribed_listing_periods(vendor_cars: DataFrame, vendor_car_listings: DataFrame, subscriptions: DataFrame,
                                 start, end) -> DataFrame:
    """Per vendor, the longest runs of days with listed cars but no subscription, and the cars' days in them.

    A subscription counts from its first to its last day unless it was deleted or is INACTIVE; one without an end covers
    nothing. Cars are listed as in ``monthly_fleet_availability``. Listings are first joined per car, so that a car counts once a
    day; then each vendor's cars and subscriptions are summed up by the days on which they begin or stop. So a vendor
    has at most one row for each day of the range, however many cars it owns.
    """
    lo, hi = as_date(start), as_date(end)
    valid = vendor_car_listings.filter(is_live_or_unknown("row_status") & is_live_or_unknown("is_cancelled"))
    listings = _within(valid, F.to_date("start_listing_date"), F.date_sub(F.to_date("end_listing_date"), 1), lo, hi)
    by_day = Window.partitionBy("vendor_car_id").orderBy("day")
    listed = _turns(listings, "vendor_car_id").withColumn("listed", (F.sum("step").over(by_day) > 0).cast("int"))
    cars = listed.select("vendor_car_id", "day", (F.col("listed") - F.coalesce(F.lag("listed").over(by_day), F.lit(0))).alias("cars"))
    owners = vendor_cars.filter(is_live_or_unknown("row_status") & F.col("vendor_id").isNotNull()).select(F.col("id").alias("vendor_car_id"), "vendor_id")
    cars = cars.filter("cars != 0").join(owners, "vendor_car_id").select("vendor_id", "day", "cars", F.lit(0).alias("covers"))

    valid = subscriptions.filter(F.col("vendor_id").isNotNull() & is_live_or_unknown("row_status") & ~F.coalesce(word_is("status", "INACTIVE"), F.lit(False)))
    covers = _turns(_within(valid, F.to_date("start_date"), F.to_date("end_date"), lo, hi, "vendor_id"), "vendor_id")
    covers = covers.select("vendor_id", "day", F.lit(0).alias("cars"), F.col("step").alias("covers"))

    turns = cars.unionByName(covers).groupBy("vendor_id", "day").agg(F.sum("cars").alias("cars"), F.sum("covers").alias("covers"))
    by_day = Window.partitionBy("vendor_id").orderBy("day")
    days = turns.select("vendor_id", "day", F.sum("cars").over(by_day).alias("cars"), F.sum("covers").over(by_day).alias("covers"),
                        F.lead("day").over(by_day).alias("until"))
    lost = (F.col("cars") > 0) & (F.col("covers") == 0)
    runs = days.withColumn("run", F.count_if(~lost).over(by_day)).filter(lost)
    return runs.groupBy("vendor_id", "run").agg(
        F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"),
        F.sum(F.col("cars") * F.datediff("until", "day")).alias("car_days")).drop("run")
