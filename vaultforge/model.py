"""Entity and link specifications that drive every vault operator.

An :class:`EntitySpec` names one business entity: the extract it is read
from, its business key, the attributes whose changes are tracked (in the
order they enter the change fingerprint) and the validation limits of its
source columns.  The retail configuration below (customers, products, orders
and the order-customer-product link) is one instance of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class EntitySpec:
    name: str
    source: str
    extract: str
    key: str
    attributes: tuple[str, ...]
    record_source: str
    required: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    decimal_limits: dict[str, tuple[int, int]] = field(default_factory=dict)
    key_is_text: bool = False

    @property
    def hk(self) -> str:
        return f"hub_{self.name}_hk"

    @property
    def bk(self) -> str:
        return f"{self.name}_bk"

    @property
    def hub(self) -> str:
        return f"hub_{self.name}"

    @property
    def details(self) -> str:
        return f"sat_{self.name}_details"

    @property
    def deleted(self) -> str:
        return f"sat_{self.name}_deleted"

    @property
    def pit(self) -> str:
        return f"pit_{self.name}"

    @property
    def delete_source(self) -> str:
        return f"{self.record_source}#delete_detector"


@dataclass(frozen=True)
class LinkSpec:
    name: str
    hk: str
    members: tuple[EntitySpec, ...]
    record_source: str


# Maximum characters of a hub business key (the vault stores keys as text of
# at most 50 characters).
BUSINESS_KEY_LIMIT = 50

CUSTOMER = EntitySpec(
    name="customer",
    source="customers",
    extract="customer_snapshots",
    key="customer_id",
    attributes=("full_name", "email", "phone", "country", "tier"),
    record_source="src.customers",
    required=("customer_id", "full_name", "email", "created_at", "updated_at"),
    # Source column limits in characters.
    text_limits={"full_name": 120, "email": 200, "phone": 30, "country": 80, "tier": 20},
)

PRODUCT = EntitySpec(
    name="product",
    source="products",
    extract="product_snapshots",
    key="product_code",
    attributes=("product_name", "category", "unit_price", "currency", "is_active"),
    record_source="src.products",
    required=(
        "product_id", "product_code", "product_name", "unit_price", "currency",
        "is_active", "created_at", "updated_at",
    ),
    text_limits={"product_code": 30, "product_name": 200, "category": 80, "currency": 3},
    decimal_limits={"unit_price": (10, 2)},
    key_is_text=True,
)

ORDER = EntitySpec(
    name="order",
    source="orders",
    extract="order_snapshots",
    key="order_id",
    attributes=("quantity", "unit_price", "total_amount", "order_date", "status"),
    record_source="src.orders",
    required=(
        "order_id", "customer_id", "product_id", "quantity", "unit_price",
        "total_amount", "order_date", "status", "created_at", "updated_at",
    ),
    text_limits={"status": 30},
    decimal_limits={"unit_price": (10, 2), "total_amount": (12, 2)},
)

LINK = LinkSpec(
    name="lnk_order_customer_product",
    hk="lnk_order_hk",
    members=(ORDER, CUSTOMER, PRODUCT),
    record_source="src.orders",
)

ENTITIES = (CUSTOMER, PRODUCT, ORDER)


@dataclass(frozen=True)
class Model:
    entities: tuple[EntitySpec, ...]
    link: LinkSpec

    def entity(self, name: str) -> EntitySpec:
        for e in self.entities:
            if e.name == name:
                return e
        raise KeyError(name)

    @property
    def vault_tables(self) -> tuple[str, ...]:
        names = [e.hub for e in self.entities]
        names += [e.details for e in self.entities]
        names += [e.deleted for e in self.entities]
        names.append(self.link.name)
        names += [e.pit for e in self.entities]
        return tuple(names)


RETAIL = Model(entities=ENTITIES, link=LINK)

# Order statuses after which an order no longer changes on its own.
FINAL_STATUSES = ("delivered", "cancelled")

# Customer tier ladder, lowest first; position + 1 is the tier rank.
TIER_LADDER = ("bronze", "silver", "gold", "platinum")
