"""Provider payload layouts and their mapping to typed staging rows.

Each brand's entity is routed to one layout by the ``adapter_routes`` table.
A layout is plain data: the staging column each JSON path fills and how the
value is converted.  One ``select`` per layout maps records; adding a
provider means adding an entry to ``LAYOUTS``, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import payload as P

LINEAGE = ["s3_bucket", "s3_key", "line_no", "batch_id", "brand_key"]

GAME_TX_COLUMNS = [
    ("platform", "string"),
    ("external_id", "string"),
    ("round_id", "string"),
    ("player_username", "string"),
    ("provider_name", "string"),
    ("game_name", "string"),
    ("game_type", "string"),
    ("bet_amount", "decimal(18,4)"),
    ("valid_bet", "decimal(18,4)"),
    ("payout_amount", "decimal(18,4)"),
    ("source_created_at", "timestamp"),
    ("source_updated_at", "timestamp"),
]

WALLET_TX_COLUMNS = [
    ("platform", "string"),
    ("transaction_type", "string"),
    ("reference_id", "string"),
    ("player_username", "string"),
    ("amount", "decimal(18,4)"),
    ("status", "string"),
    ("payment_gateway", "string"),
    ("domain", "string"),
    ("source_created_at", "timestamp"),
    ("source_updated_at", "timestamp"),
]

PLAYER_COLUMNS = [
    ("player_username", "string"),
    ("player_external_id", "string"),
    ("email", "string"),
    ("mobile_number", "string"),
    ("status", "string"),
    ("is_active", "boolean"),
    ("is_blocked", "boolean"),
    ("is_verified", "boolean"),
    ("wallet_balance", "decimal(18,4)"),
    ("source_created_at", "timestamp"),
    ("source_updated_at", "timestamp"),
]

TARGET_COLUMNS = {"game_tx": GAME_TX_COLUMNS, "wallet_tx": WALLET_TX_COLUMNS, "players": PLAYER_COLUMNS}

# Conversions: text as written, user (trimmed, lower-cased), amount
# (decimal(18,4)), ts (ISO-8601 timestamp) and flag (boolean).
CONVERTERS = {
    "text": P.text,
    "user": P.username,
    "amount": P.amount,
    "ts": P.timestamp,
    "flag": P.flag,
}


@dataclass(frozen=True)
class Layout:
    """How one provider payload layout maps to a staging table."""

    name: str
    target: str
    entities: tuple[str, ...]
    id_path: str
    created_path: str
    amount_paths: tuple[str, ...]
    fields: dict[str, tuple[str, str]] = field(default_factory=dict)

    def column(self, doc: Column, name: str, dtype: str) -> Column:
        spec = self.fields.get(name)
        if spec is None:
            return F.lit(None).cast(dtype).alias(name)
        kind, path = spec
        return CONVERTERS[kind](doc, path).cast(dtype).alias(name)

    def columns(self, doc: Column) -> list[Column]:
        return [self.column(doc, name, dtype) for name, dtype in TARGET_COLUMNS[self.target]]


# Field maps per layout: staging column -> (conversion, JSON path).
LAYOUTS = {
    "flat_game_tx": Layout(
        name="flat_game_tx",
        target="game_tx",
        entities=("gameTx",),
        id_path="$.TransactionID",
        created_path="$.GameDate",
        amount_paths=("$.TotalStakes", "$.TotalWins"),
        fields={
            "external_id": ("text", "$.TransactionID"),
            "player_username": ("user", "$.PlayerAccount"),
            "provider_name": ("text", "$.GameProvider"),
            "game_name": ("text", "$.GameName"),
            "bet_amount": ("amount", "$.TotalStakes"),
            "payout_amount": ("amount", "$.TotalWins"),
            "source_created_at": ("ts", "$.GameDate"),
            "source_updated_at": ("ts", "$.UpdateDateTime"),
        },
    ),
    "nested_game_tx": Layout(
        name="nested_game_tx",
        target="game_tx",
        entities=("gameTx",),
        id_path="$.id",
        created_path="$.dateTimeCreated",
        amount_paths=("$.bet", "$.validBet", "$.payout"),
        fields={
            "platform": ("text", "$.platform.name"),
            "external_id": ("text", "$.id"),
            "round_id": ("text", "$.vendorRoundId"),
            "player_username": ("user", "$.member.name"),
            "provider_name": ("text", "$.game.provider"),
            "game_name": ("text", "$.game.name"),
            "game_type": ("text", "$.game.type"),
            "bet_amount": ("amount", "$.bet"),
            "valid_bet": ("amount", "$.validBet"),
            "payout_amount": ("amount", "$.payout"),
            "source_created_at": ("ts", "$.dateTimeCreated"),
            "source_updated_at": ("ts", "$.dateTimeLastUpdated"),
        },
    ),
    "sample_game_tx": Layout(
        name="sample_game_tx",
        target="game_tx",
        entities=("gameTx",),
        id_path="$.externalId",
        created_path="$.createdDate",
        amount_paths=("$.betAmount", "$.payout"),
        fields={
            "platform": ("text", "$.platform"),
            "external_id": ("text", "$.externalId"),
            "player_username": ("user", "$.username"),
            "bet_amount": ("amount", "$.betAmount"),
            "payout_amount": ("amount", "$.payout"),
            "source_created_at": ("ts", "$.createdDate"),
            "source_updated_at": ("ts", "$.settledDate"),
        },
    ),
    "wallet_tx": Layout(
        name="wallet_tx",
        target="wallet_tx",
        entities=("deposits", "withdrawals"),
        id_path="$.reference_id",
        created_path="$.source_created_at",
        amount_paths=("$.amount",),
        fields={
            "platform": ("text", "$.platform"),
            "transaction_type": ("text", "$.transaction_type"),
            "reference_id": ("text", "$.reference_id"),
            "player_username": ("user", "$.player_username"),
            "amount": ("amount", "$.amount"),
            "status": ("text", "$.status"),
            "payment_gateway": ("text", "$.payment_gateway"),
            "domain": ("text", "$.domain"),
            "source_created_at": ("ts", "$.source_created_at"),
            "source_updated_at": ("ts", "$.source_updated_at"),
        },
    ),
    "players": Layout(
        name="players",
        target="players",
        entities=("players",),
        id_path="$.player_username",
        created_path="$.registeredDate",
        amount_paths=("$.wallet_balance",),
        fields={
            "player_username": ("user", "$.player_username"),
            "player_external_id": ("text", "$.player_external_id"),
            "email": ("text", "$.email"),
            "mobile_number": ("text", "$.mobile_number"),
            "status": ("text", "$.status"),
            "is_active": ("flag", "$.is_active"),
            "is_blocked": ("flag", "$.is_blocked"),
            "is_verified": ("flag", "$.is_verified"),
            "wallet_balance": ("amount", "$.wallet_balance"),
            "source_created_at": ("ts", "$.registeredDate"),
            "source_updated_at": ("ts", "$.source_updated_at"),
        },
    ),
}

GAME_LAYOUTS = ("flat_game_tx", "nested_game_tx", "sample_game_tx")


def enabled_routes(routes: DataFrame) -> DataFrame:
    """The enabled route of each (brand, entity); copies collapse.

    The table has one row per configured feed, so it is broadcast.
    """
    return F.broadcast(
        routes.filter(F.col("enabled"))
        .select("brand_key", "source_entity", "adapter")
        .dropDuplicates(["brand_key", "source_entity"])
    )


def route(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach the adapter of each record's (brand, entity); never drops a record."""
    return records.join(enabled_routes(routes), ["brand_key", "source_entity"], "left").withColumn(
        "routed", F.col("adapter").isNotNull()
    )


def adapter_routing(records: DataFrame, routes: DataFrame) -> DataFrame:
    return route(records, routes).select(
        "s3_bucket", "s3_key", "line_no", "brand_key", "source_entity", "adapter", "routed"
    )


def adapt(routed: DataFrame, layout_name: str, extra: list[str] | None = None) -> DataFrame:
    """Typed staging rows of the routed records that use one layout."""
    layout = LAYOUTS[layout_name]
    doc = F.col("doc")
    keep = list(LINEAGE) + list(extra or [])
    if layout.target == "wallet_tx" and "source_entity" not in keep:
        keep.append("source_entity")
    return routed.filter(
        (F.col("adapter") == layout_name) & F.col("is_json") & F.col("source_entity").isin(list(layout.entities))
    ).select(*keep, *layout.columns(doc))


def adapt_game_tx(routed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows of all game-transaction layouts, mapped in one pass.

    Each staging column is a CASE over the record's layout, so a record is
    converted once by its own field map and the three layouts share one
    scan and one projection.
    """
    doc = F.col("doc")
    adapter = F.col("adapter")
    keep = list(LINEAGE) + list(extra or [])
    cols = []
    for name, dtype in GAME_TX_COLUMNS:
        value = None
        for layout_name in GAME_LAYOUTS:
            expr = LAYOUTS[layout_name].column(doc, name, dtype)
            value = F.when(adapter == layout_name, expr) if value is None else value.when(adapter == layout_name, expr)
        cols.append(value.cast(dtype).alias(name))
    rows = routed.filter(adapter.isin(list(GAME_LAYOUTS)) & F.col("is_json") & (F.col("source_entity") == "gameTx"))
    return rows.select(*keep, *cols)


def game_key_columns(doc: Column, adapter: Column) -> dict[str, Column]:
    """platform and external_id of a gameTx payload, as written, by layout."""
    platform = F.lit(None).cast("string")
    external = F.lit(None).cast("string")
    for name in GAME_LAYOUTS:
        layout = LAYOUTS[name]
        p_spec = layout.fields.get("platform")
        e_spec = layout.fields["external_id"]
        p_val = P.text(doc, p_spec[1]) if p_spec else F.lit(None).cast("string")
        platform = F.when(adapter == name, p_val).otherwise(platform)
        external = F.when(adapter == name, P.text(doc, e_spec[1])).otherwise(external)
    return {"platform": platform, "external_id": external}
