"""The product and store hierarchy as encoded in the IDs, e.g. FOODS > FOODS_3 > FOODS_3_090."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

from shelfcast.domain import CATEGORIES, STATES

_CATEGORY = f"({'|'.join(CATEGORIES)})"
_STATE = f"({'|'.join(STATES)})"

ITEM_ID_PATTERN = rf"^{_CATEGORY}_[0-9]+_[0-9]{{3}}\z"
STORE_ID_PATTERN = rf"^{_STATE}_[0-9]+\z"

# Matches category/department/item/state/store, where each ID is prefixed by its parent's ID.
_VALID_HIERARCHY_PATTERN = (
    rf"^{_CATEGORY}/(\1_[0-9]+)/\2_[0-9]{{3}}/{_STATE}/\3_[0-9]+\z"
)


def is_sound() -> Column:
    """Check that a row's five hierarchy IDs are well formed and mutually consistent."""
    path_sql = (
        "concat(cat_id, '/', dept_id, '/', item_id, '/', state_id, '/', store_id)"
    )
    return expr(f"({path_sql} rlike r'{_VALID_HIERARCHY_PATTERN}') is true")


def has_series_keys() -> Column:
    """Check that both `item_id` and `store_id` are non-null."""
    return expr("item_id is not null and store_id is not null")


def derive_parent_ids() -> dict[str, Column]:
    """Derive department, category and state from valid series keys to avoid shuffling them."""
    return {
        "dept_id": substring_index("item_id", "_", 2),
        "cat_id": substring_index("item_id", "_", 1),
        "state_id": substring_index("store_id", "_", 1),
    }
