"""The eleven reports as Spark SQL over the six mart tables, for callers to edit and run.

Each statement references ``order_detail`` exactly once, in its first CTE, so a filter added there
applies to the whole report. ``run_sql`` runs a statement and binds its ``:name`` parameter.

Eight reports use the ``quarter_totals`` CTE, and four of those also use ``country_totals``. When
statements are combined into one query, Spark computes each shared CTE only once.
"""

from textwrap import dedent, indent

from martwright.functions.text import WHITE_SPACE

_ESCAPED_WHITE_SPACE = "".join(f"\\u{ord(character):04X}" for character in WHITE_SPACE)
_NAME_PREDICATE = (
    f"btrim(first_name || ' ' || last_name, '{_ESCAPED_WHITE_SPACE}') = :name"
)

# Common table expressions (CTEs) used to build the report statements.
_CTES = {
    "lines": "SELECT * FROM order_detail",
    "sales": """
        SELECT *, quantity_ordered * product_unit_price AS amount
        FROM lines JOIN product USING (product_id)
    """,
    "namesakes": f"""
        SELECT customer_id, first_name || ' ' || last_name AS name
        FROM customer
        WHERE {_NAME_PREDICATE}
    """,
    "quarter_totals": """
        SELECT year(order_date) AS year, quarter(order_date) AS quarter, customer_id,
            sum(amount) AS amount
        FROM sales
        GROUP BY year(order_date), quarter(order_date), customer_id
    """,
    # With = instead of <=>, Spark would recompute quarter_totals with null customer ids excluded.
    "customer_sales": """
        SELECT customer.*, amount
        FROM (SELECT customer_id AS buyer, sum(amount) AS amount FROM quarter_totals GROUP BY buyer)
        JOIN customer ON buyer <=> customer_id
        WHERE customer_id IS NOT NULL
    """,
    "country_totals": """
        SELECT country_id, sum(amount) AS amount FROM customer_sales GROUP BY country_id
    """,
    "country_sales": """
        SELECT region, country, sum(amount) AS amount
        FROM country_totals JOIN country USING (country_id) JOIN region USING (region_id)
        GROUP BY region, country
    """,
    "quarter_sales": """
        SELECT 'Q' || quarter AS quarter, bigint(year) AS year, customer_id, round(amount) AS amount
        FROM quarter_totals
    """,
    "quarter_ranks": """
        SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY amount DESC) AS place
        FROM quarter_sales
    """,
    "month_sales": """
        SELECT month(order_date) AS month_no, sum(round(amount)) AS amount
        FROM sales
        GROUP BY month(order_date)
    """,
    "gaps": """
        SELECT customer_id, order_date, count(*) AS line_count, zeroifnull(datediff(
            order_date, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
        )) AS days
        FROM lines
        GROUP BY customer_id, order_date
    """,
    "longest_gaps": """
        SELECT customer_id, max(days) AS days, min_by(order_date, (-days, order_date)) AS ended_on
        FROM gaps
        GROUP BY customer_id
        HAVING sum(line_count) > 1
    """,
}

# Maps each report to its CTE names (excluding the initial "lines" CTE) and its final query.
_REPORTS = {
    "customer_order_lines": (
        ["sales", "namesakes"],
        """
        SELECT name, product_name, string(order_date) AS order_date,
            double(product_unit_price) AS product_unit_price, quantity_ordered,
            double(round(amount, 2)) AS total
        FROM sales JOIN namesakes USING (customer_id)
        WHERE customer_id = (SELECT max(customer_id) FROM namesakes)
        """,
    ),
    "customer_total": (
        ["sales", "quarter_totals", "customer_sales"],
        f"""
        SELECT first_name || ' ' || last_name AS name, double(round(sum(amount), 2)) AS total
        FROM customer_sales
        WHERE {_NAME_PREDICATE}
        GROUP BY customer_id, name
        """,
    ),
    "sales_by_customer": (
        ["sales", "quarter_totals", "customer_sales"],
        """
        SELECT first_name || ' ' || last_name AS name, double(round(amount, 2)) AS total
        FROM customer_sales
        ORDER BY total DESC, name
        """,
    ),
    "sales_by_region": (
        ["sales", "quarter_totals", "customer_sales", "country_totals"],
        """
        SELECT region, double(round(sum(amount), 2)) AS total
        FROM country_totals JOIN country USING (country_id) JOIN region USING (region_id)
        GROUP BY region_id, region
        ORDER BY total DESC, region
        """,
    ),
    "sales_by_country": (
        ["sales", "quarter_totals", "customer_sales", "country_totals"],
        """
        SELECT country, double(round(sum(amount))) AS total
        FROM country_totals JOIN country USING (country_id)
        GROUP BY country
        ORDER BY total DESC, country
        """,
    ),
    "country_rank_in_region": (
        [
            "sales",
            "quarter_totals",
            "customer_sales",
            "country_totals",
            "country_sales",
        ],
        """
        SELECT region, country, double(round(amount)) AS country_total,
            bigint(rank() OVER (PARTITION BY region ORDER BY round(amount) DESC)) AS total_rank
        FROM country_sales
        ORDER BY region, total_rank, country
        """,
    ),
    "top_country_per_region": (
        [
            "sales",
            "quarter_totals",
            "customer_sales",
            "country_totals",
            "country_sales",
        ],
        """
        SELECT region, country, double(round(amount)) AS country_total,
            bigint(place) AS country_regional_rank
        FROM (
            SELECT *, rank() OVER (PARTITION BY region ORDER BY amount DESC) AS place
            FROM country_sales
        )
        WHERE place = 1
        ORDER BY region, country
        """,
    ),
    "customer_quarterly_sales": (
        ["sales", "quarter_totals", "quarter_sales"],
        """
        SELECT quarter, year, customer_id, double(amount) AS total
        FROM quarter_sales
        ORDER BY year, quarter, customer_id
        """,
    ),
    "top_customers_per_quarter": (
        ["sales", "quarter_totals", "quarter_sales", "quarter_ranks"],
        """
        SELECT quarter, year, customer_id, double(amount) AS total, bigint(place) AS customer_rank
        FROM quarter_ranks
        WHERE place <= 5
        ORDER BY year, quarter, customer_rank, customer_id
        """,
    ),
    "monthly_sales_rank": (
        ["sales", "month_sales"],
        """
        SELECT date_format(make_date(2000, month_no, 15), 'MMMM') AS month, double(amount) AS total,
            bigint(row_number() OVER (ORDER BY amount DESC, month_no)) AS total_rank
        FROM month_sales
        ORDER BY total_rank
        """,
    ),
    "longest_order_gap": (
        ["gaps", "longest_gaps"],
        """
        SELECT customer_id, first_name, last_name, country, string(ended_on) AS order_date,
            string(date_sub(ended_on, days)) AS previous_order_date,
            double(days) AS max_days_without_order
        FROM longest_gaps JOIN customer USING (customer_id) JOIN country USING (country_id)
        ORDER BY max_days_without_order DESC, customer_id DESC
        """,
    ),
}
REPORT_NAMES = tuple(_REPORTS)


def build_report_sql(name: str) -> str:
    """Build a self-contained SQL statement that reproduces the report's schema, rows and order."""
    if name not in _REPORTS:
        raise ValueError(f"there is no report named {name}")
    cte_names, query = _REPORTS[name]
    cte_definitions = (
        f"{cte_name} AS (\n{indent(dedent(_CTES[cte_name]).strip(), '    ')}\n)"
        for cte_name in ("lines", *cte_names)
    )
    return "WITH " + ",\n".join(cte_definitions) + dedent(query)
