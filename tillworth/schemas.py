"""Schemas of the input tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SaleField:
    """A sales line field: its header in text files, column name, data type and numeric format regex."""

    heading: str
    column: str
    type: str
    pattern: str | None = None


# Sales line fields, in point-of-sale export order.
SALE_FIELDS = (
    SaleField("custKey", "cust_key", "bigint", r"-?[0-9]{1,18}"),
    SaleField("dtKey", "dt_key", "int", r"-?[0-9]{1,9}"),
    SaleField("SKU", "sku", "string"),
    SaleField("productDesc", "product_desc", "string"),
    SaleField("orderType", "order_type", "string"),
    SaleField("tnsCount", "tns_count", "bigint", r"-?[0-9]{1,18}"),
    SaleField("gross", "gross", "decimal(18,2)", r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"),
)
SALE_TYPES = {field.column: field.type for field in SALE_FIELDS}
SALE_COLUMNS = tuple(SALE_TYPES)


@dataclass(frozen=True)
class InputTable:
    """An input table's name in the data folder and its column types."""

    name: str
    types: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


LOG = InputTable("transaction_lines", {"line_id": "bigint", **SALE_TYPES})
FEED = InputTable(
    "line_feed", {"message_id": "bigint", "sent_at": "timestamp_ntz", **LOG.types}
)
EXPORT_ARCHIVE = InputTable(
    "export_lines", {"file_name": "string", "line_no": "bigint", "raw_text": "string"}
)
REQUESTS = InputTable(
    "valuation_requests",
    {
        "request_id": "bigint",
        "batch_no": "int",
        "money": "double",
        "remaining_life": "int",
        "pr_churn": "double",
        "pr_discount": "double",
    },
)
SCENARIOS = InputTable(
    "valuation_scenarios",
    {
        "scenario_id": "bigint",
        "scenario_name": "string",
        "discount_rate": "double",
        "life_extension": "int",
        "churn_after": "int",
    },
)
