"""What products earn: revenue classes, the return on stock, and the effect of price changes.

These reports value each feed row at the price it was sent with, so they take
the feed itself; the star model keeps prices apart from facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import exact_product, exact_ratio, feed_date, hundredths, month_start, store_region_label
from shelfwise.functions.measures import exact_money
from shelfwise.functions.sqltext import PRODUCT_PROFILE_CTE, STAR_CTES, cents, label, parsed, ratio
from shelfwise.operators.pairs import SR, pair_day_state
from shelfwise.operators.products import product_profile
from shelfwise.operators.replenishment import OVERSTOCK_SQL, PAIR_STATE_SQL
from shelfwise.sources.model import normalize


def abc_classification(feed: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class of each product in each logical store by its share of the revenue.

    Products are ranked by revenue. Those ranked before a product earn a share
    of the store's total: below ``a_percent`` the product is in class A, below
    ``b_percent`` in B, else in C. Equal revenues share a class. Products that
    earned nothing are in C.
    """
    sales = feed.groupBy("Store_ID", "Product_ID").agg(F.sum(exact_product("Units_Sold", hundredths("Price"))).alias("revenue"))
    labels = feed.select("Store_ID", store_region_label().alias(SR)).where(F.col(SR).isNotNull()).distinct()
    pairs = sales.where(F.col("Product_ID").isNotNull()).join(labels, "Store_ID").groupBy(SR, "Product_ID").agg(F.sum("revenue").alias("revenue"))

    # A store has one row for each product here.
    ranked = Window.partitionBy(SR).orderBy(F.desc_nulls_last("revenue"))
    earned = F.when(F.col("revenue") > 0, F.col("revenue"))
    equals = ranked.rangeBetween(Window.currentRow, Window.currentRow)
    shares = pairs.select(
        SR,
        "Product_ID",
        "revenue",
        F.sum(earned).over(Window.partitionBy(SR)).alias("total"),
        F.sum(earned).over(ranked).alias("so_far"),
        F.sum(earned).over(equals).alias("equal"),
    )
    ahead = exact_product(F.col("so_far") - F.col("equal"), F.lit(100))
    earns = F.col("revenue") > 0
    return shares.select(
        SR,
        "Product_ID",
        exact_money("revenue", F.lit(1)).alias("Revenue"),
        F.when(earns, exact_ratio(exact_product("so_far", F.lit(100)), "total", 2)).alias("Cumulative_Share_Pct"),
        F.when(earns & (ahead < exact_product("total", F.lit(a_percent))), "A")
        .when(earns & (ahead < exact_product("total", F.lit(b_percent))), "B")
        .otherwise("C")
        .alias("ABC_Class"),
    )


def gross_margin_return(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """Gross margin per category and month, and how it compares with the money tied up in stock.

    A day's cost is that of the supply terms in force on it. Sales without a
    known cost earn no margin and are counted in ``Uncosted_Units``.
    """
    day = feed_date("Date")
    price = hundredths("Price")
    priced = F.when(price.isNotNull(), F.col("Units_Sold"))
    daily = feed.where(day.isNotNull()).groupBy("Product_ID", day.alias("day")).agg(
        F.sum("Units_Sold").alias("units"),
        F.sum(priced).alias("priced_units"),
        F.sum(exact_product("Units_Sold", price)).alias("revenue"),
        F.sum("Inventory_Level").alias("level"),
    )

    started = terms.where("product_id IS NOT NULL AND valid_from IS NOT NULL").groupBy(F.col("product_id").alias("product"), "valid_from")
    costs = started.agg(F.max_by(hundredths("unit_cost"), "term_id").alias("cost"))
    costs = costs.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("product").orderBy("valid_from")))
    in_force = (F.col("d.Product_ID") == F.col("c.product")) & (F.col("day") >= F.col("valid_from"))
    in_force = in_force & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    category = feed.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID").agg(F.min("Category").alias("Category"))
    costed = daily.alias("d").join(costs.alias("c"), in_force, "left").join(category, "Product_ID", "left")

    days = costed.groupBy("Category", "day").agg(
        F.sum(F.col("revenue") - exact_product("priced_units", "cost")).alias("margin"),
        F.sum(exact_product("level", "cost")).alias("stock"),
        F.sum(F.when(F.col("cost").isNull(), F.col("units"))).alias("uncosted"),
    )
    months = days.groupBy("Category", month_start(F.col("day")).alias("Month")).agg(
        F.sum("margin").alias("margin"), F.sum("stock").alias("stock"), F.sum("uncosted").alias("uncosted"), F.count(F.lit(1)).alias("days")
    )
    return months.select(
        "Category",
        "Month",
        exact_money("margin", F.lit(1)).alias("Gross_Margin"),
        exact_money("stock", "days").alias("Avg_Stock_Cost"),
        exact_ratio(exact_product("margin", "days"), "stock", 4).alias("Margin_Return"),
        F.coalesce("uncosted", F.lit(0)).cast("long").alias("Uncosted_Units"),
    )


def price_change_effect(feed: DataFrame, days: int = 28) -> DataFrame:
    """Mean sales in the ``days`` before each price change of a product and in those from it on.

    A product's price on a day is the highest it was sent with. Other changes
    within these days don't shorten them.
    """
    day = feed_date("Date")
    known = feed.where(day.isNotNull() & F.col("Product_ID").isNotNull() & F.col("Price").isNotNull() & F.col("Units_Sold").isNotNull())
    daily = known.groupBy("Product_ID", day.alias("Change_Date")).agg(
        F.max("Price").alias("New_Price"), F.sum("Units_Sold").alias("units"), F.count(F.lit(1)).alias("n")
    )
    # A product has one row for each day here.
    dated = Window.partitionBy("Product_ID").orderBy("Change_Date")
    numbered = Window.partitionBy("Product_ID").orderBy(F.unix_date("Change_Date"))
    before, after = numbered.rangeBetween(-days, -1), numbered.rangeBetween(0, days - 1)
    changes = daily.select(
        "Product_ID",
        "Change_Date",
        F.lag("New_Price").over(dated).alias("Old_Price"),
        "New_Price",
        *(F.sum(c).over(w).alias(f"{c}_{name}") for name, w in (("before", before), ("after", after)) for c in ("units", "n")),
    ).where(F.col("Old_Price") != F.col("New_Price"))
    was, now = exact_product("units_before", "n_after"), exact_product("units_after", "n_before")
    return changes.select(
        "Product_ID",
        "Change_Date",
        "Old_Price",
        "New_Price",
        exact_ratio("units_before", "n_before", 4).alias("Units_Before"),
        exact_ratio("units_after", "n_after", 4).alias("Units_After"),
        F.when(F.col("units_before") > 0, exact_ratio((now - was) * 100, was, 2)).alias("Sales_Change_Pct"),
    )


def markdown_plan(feed: DataFrame, sell_days: int = 28) -> DataFrame:
    """The smallest price cut that lets stock which won't sell within ``sell_days`` days do so.

    ``Response`` is the percent of sales that a category gains for each percent
    off, a line through the origin fitted to its products' price changes. A
    pair whose stock no cut from 1 to 99 percent would clear has no
    ``Markdown_Pct`` and no ``New_Price``.
    """
    model = normalize(feed)
    profile = product_profile(model.product).select("Product_ID", "Category")
    changes = price_change_effect(feed).where(F.col("Sales_Change_Pct").isNotNull() & (F.col("Old_Price") > 0)).join(profile, "Product_ID", "left")
    change = (F.col("New_Price") - F.col("Old_Price")).cast("double") * 100 / F.col("Old_Price").cast("double")
    response = changes.groupBy("Category").agg((-F.sum(change * F.col("Sales_Change_Pct")) / F.sum(change * change)).alias("Response"))

    day = feed_date("Date")
    priced = feed.where(day.isNotNull() & F.col("Product_ID").isNotNull() & F.col("Price").isNotNull() & F.col("Units_Sold").isNotNull())
    prices = priced.groupBy("Product_ID").agg(F.max(F.struct(day.alias("day"), "Price")).getField("Price").alias("Price"))

    sold = F.greatest(F.col("sold"), F.lit(0)) * sell_days
    stock = F.col("Latest_Stock") * F.col("days")
    over = (stock > F.col("sold") * 7) & (F.col("Latest_Stock") > 0) & (stock > sold)
    pairs = pair_day_state(model).where(F.col(SR).isNotNull() & F.col("Product_ID").isNotNull() & over)
    rows = pairs.join(profile, "Product_ID", "left").join(prices, "Product_ID", "left")
    known = rows.join(response.withColumnRenamed("Category", "of"), F.col("Category").eqNullSafe(F.col("of")), "left")
    enough = F.filter(F.sequence(F.lit(1), F.lit(99)), lambda cut: sold * (1 + F.col("Response") * cut / 100) >= stock)
    planned = known.withColumn("Markdown_Pct", F.get(enough, F.lit(0)))
    return planned.select(
        SR,
        "Product_ID",
        "Latest_Stock",
        "Category",
        "Response",
        "Price",
        "Markdown_Pct",
        F.round(F.col("Price") * (100 - F.col("Markdown_Pct")) / 100, 2).cast("decimal(7,2)").alias("New_Price"),
    )


# Revenue classes; each product is compared with all that earn more.
ABC_CLASSIFICATION_SQL = f"""
WITH labels AS (SELECT DISTINCT Store_ID, {label()} AS sr FROM inventory_forecasting WHERE {label()} IS NOT NULL),
pairs AS (
    SELECT sr, Product_ID, SUM(Units_Sold * {cents("Price")})::HUGEINT AS r
    FROM inventory_forecasting JOIN labels USING (Store_ID)
    WHERE Product_ID IS NOT NULL
    GROUP BY sr, Product_ID
),
totals AS (SELECT sr, SUM(r)::HUGEINT AS total FROM pairs WHERE r > 0 GROUP BY sr),
ranked AS (
    SELECT a.sr, a.Product_ID, a.r, SUM(b.r)::HUGEINT AS so_far, coalesce(SUM(b.r) FILTER (WHERE b.r > a.r), 0)::HUGEINT AS ahead
    FROM pairs a LEFT JOIN pairs b ON a.sr = b.sr AND a.r > 0 AND b.r >= a.r
    GROUP BY ALL
)
SELECT sr AS Store_Region_ID, Product_ID, (r / 100)::DECIMAL(38,2) AS Revenue,
       CASE WHEN r > 0 THEN {ratio("100 * so_far", "total", 2)} END AS Cumulative_Share_Pct,
       CASE WHEN r > 0 AND 100 * ahead < 80 * total THEN 'A' WHEN r > 0 AND 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS ABC_Class
FROM ranked LEFT JOIN totals USING (sr)"""

# Margin and stock cost of each feed row at the cost in force on its day.
GROSS_MARGIN_RETURN_SQL = f"""{STAR_CTES},
{PRODUCT_PROFILE_CTE},
dated AS (SELECT *, {parsed()} AS d FROM feed WHERE {parsed()} IS NOT NULL),
costed AS (
    SELECT p.Category AS cat, d, Units_Sold AS u, {cents("dated.Price")} AS price, Inventory_Level AS l,
           (SELECT {cents("unit_cost")} FROM supply_terms t WHERE t.product_id = dated.Product_ID AND t.valid_from <= d
            ORDER BY valid_from DESC, term_id DESC LIMIT 1) AS cost
    FROM dated LEFT JOIN profile p ON dated.Product_ID = p.Product_ID
),
months AS (
    SELECT cat, date_trunc('month', d)::DATE AS m, SUM(u * (price - cost))::HUGEINT AS margin, SUM(l * cost)::HUGEINT AS stock,
           COUNT(DISTINCT d) AS days, coalesce(SUM(u) FILTER (WHERE cost IS NULL), 0)::BIGINT AS uncosted
    FROM costed GROUP BY ALL
)
SELECT cat AS Category, m AS Month, (margin / 100)::DECIMAL(38,2) AS Gross_Margin,
       {ratio("stock", "days * 100", 2)}::DECIMAL(38,2) AS Avg_Stock_Cost, {ratio("margin * days", "stock", 4)} AS Margin_Return,
       uncosted AS Uncosted_Units
FROM months"""

# Sales around each price change, found again in the feed rows for each change.
PRICE_CHANGE_EFFECT_SQL = f"""
WITH known AS (
    SELECT Product_ID AS p, {parsed()} AS d, Price, Units_Sold AS u FROM inventory_forecasting
    WHERE Product_ID IS NOT NULL AND Price IS NOT NULL AND Units_Sold IS NOT NULL AND {parsed()} IS NOT NULL
),
prices AS (SELECT p, d, MAX(Price) AS price FROM known GROUP BY p, d),
changes AS (
    SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY p ORDER BY d) AS old FROM prices) WHERE old <> price
),
sales AS (
    SELECT c.p, c.d, old, c.price, SUM(u) FILTER (WHERE k.d < c.d) AS b, COUNT(*) FILTER (WHERE k.d < c.d) AS nb,
           SUM(u) FILTER (WHERE k.d >= c.d) AS a, COUNT(*) FILTER (WHERE k.d >= c.d) AS na
    FROM changes c JOIN known k ON k.p = c.p AND k.d BETWEEN c.d - 28 AND c.d + 27
    GROUP BY c.p, c.d, old, c.price
)
SELECT p AS Product_ID, d AS Change_Date, old AS Old_Price, price AS New_Price, {ratio("b", "nb", 4)} AS Units_Before,
       {ratio("a", "na", 4)} AS Units_After,
       CASE WHEN b > 0 THEN {ratio("100 * (a * nb - b * na)", "b * na", 2)} END AS Sales_Change_Pct
FROM sales"""

# Price cuts for overstock, trying each percentage; responses are unrounded doubles.
MARKDOWN_PLAN_SQL = f"""{PAIR_STATE_SQL},
{PRODUCT_PROFILE_CTE},
response AS (
    SELECT Category, -sum(p * s) / sum(p * p) AS r FROM (
        SELECT Category, 100 * (New_Price::DOUBLE - Old_Price) / Old_Price AS p, Sales_Change_Pct AS s
        FROM ({PRICE_CHANGE_EFFECT_SQL}) LEFT JOIN profile USING (Product_ID) WHERE Sales_Change_Pct IS NOT NULL AND Old_Price > 0
    ) GROUP BY ALL
),
prices AS (
    SELECT Product_ID, max({{'d': {parsed()}, 'p': Price}}).p AS price FROM feed
    WHERE {parsed()} IS NOT NULL AND Price IS NOT NULL AND Units_Sold IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT st.*, p.Category, r, price FROM ({OVERSTOCK_SQL}) o JOIN st ON st.sr = o.Store_Region_ID AND st.Product_ID = o.Product_ID
    LEFT JOIN profile p ON p.Product_ID = st.Product_ID LEFT JOIN response ON response.Category IS NOT DISTINCT FROM p.Category
    LEFT JOIN prices ON prices.Product_ID = st.Product_ID
    WHERE st.Latest_Stock > 0 AND st.Latest_Stock * days > 28 * greatest(sold, 0)
),
cuts AS (
    SELECT *, (SELECT min(m) FROM range(1, 100) t(m) WHERE 28 * greatest(sold, 0) * (1 + r * m / 100) >= Latest_Stock * days) AS cut FROM pairs
)
SELECT sr AS Store_Region_ID, Product_ID, Latest_Stock, Category, r AS Response, price AS Price, cut::INTEGER AS Markdown_Pct,
       round(price * (100 - cut)::DECIMAL(5,0) * 0.01, 2)::DECIMAL(7,2) AS New_Price
FROM cuts"""
