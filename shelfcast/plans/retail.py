"""Schemas and cleaning recipes for the retail dataset. Each row is one observation of an item at an outlet."""

from shelfcast.operators.group_values import GroupingLevel, single_column_levels
from shelfcast.operators.imputation import ImputationStep
from shelfcast.plans.recipe import LabelRule, CleaningRecipe
from shelfcast.sources.csv_lines import CsvLayout

ITEM = "item_identifier"
WEIGHT = "item_weight"
FAT = "item_fat_content"
VISIBILITY = "item_visibility"
ITEM_TYPE = "item_type"
PRICE = "item_mrp"
OUTLET = "outlet_identifier"
YEAR = "outlet_establishment_year"
OUTLET_SIZE = "outlet_size"
LOCATION_TYPE = "outlet_location_type"
OUTLET_TYPE = "outlet_type"
SALES = "item_outlet_sales"

COLUMN_TYPES = {
    ITEM: "string",
    WEIGHT: "double",
    FAT: "string",
    VISIBILITY: "double",
    ITEM_TYPE: "string",
    PRICE: "double",
    OUTLET: "string",
    YEAR: "bigint",
    OUTLET_SIZE: "string",
    LOCATION_TYPE: "string",
    OUTLET_TYPE: "string",
    SALES: "double",
}
FEATURES = tuple(name for name in COLUMN_TYPES if name != SALES)
IDENTIFIERS = (ITEM, OUTLET)

DATA_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items())
FEED_SCHEMA = f"message_id bigint, row_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, {DATA_SCHEMA}"
ENCODED_SCHEMA = ", ".join(["row_id bigint", *(f"{name} double" for name in FEATURES)])
ENCODED_LABELLED_SCHEMA = f"{ENCODED_SCHEMA}, {SALES} double"
CSV_LAYOUT = CsvLayout(DATA_SCHEMA, required=IDENTIFIERS, target=SALES)

# Each outlet has one size and each item has one weight, so nulls can be imputed from rows with the same key.
ENTITY_KEYS = {OUTLET_SIZE: OUTLET, WEIGHT: ITEM}

# Predictors used to impute each column, in priority order.
PREDICTORS = {
    OUTLET_SIZE: (OUTLET_TYPE, LOCATION_TYPE, YEAR),
    WEIGHT: (FAT, ITEM_TYPE, PRICE),
    VISIBILITY: (ITEM, OUTLET),
}

# Predictors to test for a dependency with each column that has missing values.
CANDIDATE_PREDICTORS = {
    **PREDICTORS,
    VISIBILITY: (
        FAT,
        ITEM_TYPE,
        PRICE,
        ITEM,
        OUTLET,
        LOCATION_TYPE,
        OUTLET_SIZE,
        OUTLET_TYPE,
    ),
}

# Minimum rows per item-outlet pair; the median of a smaller group is too noisy to use.
MIN_PAIR_ROWS = 3

MEDIAN_LEVELS = {
    "pair": GroupingLevel("pair", (ITEM, OUTLET), MIN_PAIR_ROWS),
    "item": GroupingLevel("item", (ITEM,)),
    "outlet": GroupingLevel("outlet", (OUTLET,)),
    "outlet_type": GroupingLevel("outlet_type", (OUTLET_TYPE,)),
    "global": GroupingLevel("global"),
}

KEY_MODE_STEPS = {
    column: ImputationStep("mode", (GroupingLevel("key_mode", (key,)),), stage=2)
    for column, key in ENTITY_KEYS.items()
}
UNANIMOUS_STEPS = {
    OUTLET_SIZE: ImputationStep(
        "unanimous", single_column_levels(*PREDICTORS[OUTLET_SIZE]), stage=3
    ),
    WEIGHT: ImputationStep(
        "unanimous", single_column_levels(*PREDICTORS[WEIGHT]), stage=4
    ),
    VISIBILITY: ImputationStep(
        "unanimous", single_column_levels(*PREDICTORS[VISIBILITY]), stage=6
    ),
}
OVERALL_MODE_STEP = ImputationStep("mode", (GroupingLevel("overall_mode"),), stage=5)
VISIBILITY_MEDIAN_STEP = ImputationStep(
    "median",
    (
        GroupingLevel("pair_median", (ITEM, OUTLET), MIN_PAIR_ROWS),
        GroupingLevel("outlet_median", (OUTLET,)),
    ),
    stage=6,
)

# Normalize spelling variants of the fat label, and override it for non-food items by identifier prefix.
FAT_LABEL_RULE = LabelRule(
    FAT,
    spellings={"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"},
    identifier=ITEM,
    overrides={"NC": "Inedible"},
)

RECIPE = CleaningRecipe(
    columns=FEATURES,
    zero_means_missing=(VISIBILITY,),
    fills={
        OUTLET_SIZE: (KEY_MODE_STEPS[OUTLET_SIZE], UNANIMOUS_STEPS[OUTLET_SIZE]),
        WEIGHT: (KEY_MODE_STEPS[WEIGHT], UNANIMOUS_STEPS[WEIGHT], OVERALL_MODE_STEP),
        VISIBILITY: (UNANIMOUS_STEPS[VISIBILITY], VISIBILITY_MEDIAN_STEP),
    },
    labels=(FAT_LABEL_RULE,),
)

# Recipe for incoming feed rows: uses only lookups that do not depend on an earlier imputation step.
FEED_RECIPE = CleaningRecipe(
    columns=FEATURES,
    zero_means_missing=(VISIBILITY,),
    fills={
        OUTLET_SIZE: (KEY_MODE_STEPS[OUTLET_SIZE],),
        WEIGHT: (
            ImputationStep(
                "mode", KEY_MODE_STEPS[WEIGHT].levels + OVERALL_MODE_STEP.levels
            ),
        ),
        VISIBILITY: (VISIBILITY_MEDIAN_STEP,),
    },
    labels=(FAT_LABEL_RULE,),
)
