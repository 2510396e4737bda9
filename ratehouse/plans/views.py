"""SQL views: bronze and silver per series, and gold per pair with series-named columns."""

from ratehouse.plans.tables import BRONZE, GOLD, SILVER
from ratehouse.sources.warehouse import Warehouse, validate_identifier

PAIR_VIEW = "gold_monthly_real_interest"


def create_series_views(warehouse: Warehouse, series: str) -> None:
    """Create the ``bronze_<series>_raw`` and ``silver_<series>`` views, which reflect later loads."""
    validate_identifier(series, "series")
    view_definitions = {
        f"bronze_{series}_raw": (BRONZE, "* EXCEPT (upload_id, uploaded_at)"),
        f"silver_{series}": (SILVER, "*"),
    }
    for view, (spec, columns) in view_definitions.items():
        warehouse.spark.sql(
            f"""
            CREATE OR REPLACE VIEW {warehouse.qualified(view)} AS
            SELECT {columns} FROM {warehouse.table(spec).name} WHERE series_name = '{series}'"""
        )


def create_pair_view(
    warehouse: Warehouse,
    pair_id: int,
    interest_series: str,
    inflation_series: str,
    view: str = PAIR_VIEW,
) -> None:
    """Create a view of one pair's gold rows, naming the two input columns after their series."""
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {warehouse.qualified(view)} AS
        SELECT reference_month,
               interest_avg_month_pct AS {validate_identifier(interest_series, "series")}_avg_month_pct,
               inflation_month_pct AS {validate_identifier(inflation_series, "series")}_month_pct,
               * EXCEPT (pair_id, reference_month, interest_avg_month_pct, inflation_month_pct)
        FROM {warehouse.table(GOLD).name} WHERE pair_id = {int(pair_id)}""")
