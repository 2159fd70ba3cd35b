"""DuckDB reference queries for the jobs in ``cards``."""

from tallyfit.plans.common_sql import side


def _category_index_sql(column_name: str) -> str:
    return f"""
    SELECT {column_name}, row_number() OVER (ORDER BY count(*) DESC, {column_name}) - 1 AS number
    FROM accounts WHERE side = 'train' AND {column_name} IS NOT NULL
    GROUP BY {column_name}
    """


ACCOUNT_SPLITS = (
    f"SELECT account_id, {side('account_id', 0.7)} AS side FROM card_accounts"
)

CATEGORY_INDICES = f"""
WITH accounts AS (SELECT *, {side("account_id", 0.7)} AS side FROM card_accounts),
     educations AS ({_category_index_sql("education")}),
     statuses AS ({_category_index_sql("marital_status")}),
     products AS ({_category_index_sql("card_product")})
SELECT account_id, side,
       coalesce(educations.number, (SELECT count(*) FROM educations))::INT AS education_index,
       coalesce(statuses.number, (SELECT count(*) FROM statuses))::INT AS marital_index,
       coalesce(products.number, (SELECT count(*) FROM products))::INT AS product_index
FROM accounts
LEFT JOIN educations USING (education)
LEFT JOIN statuses USING (marital_status)
LEFT JOIN products USING (card_product)
"""
