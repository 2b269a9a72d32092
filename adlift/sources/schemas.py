"""Declared schemas of the three platform exports and of the unified mart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PLATFORMS = ("facebook", "google", "tiktok")

# Display names used by the dashboard feeds, in stacking order.
DISPLAY_NAMES = {"facebook": "Facebook", "google": "Google", "tiktok": "TikTok"}


def _fields(spec: str) -> T.StructType:
    kinds = {
        "date": T.DateType(),
        "string": T.StringType(),
        "bigint": T.LongType(),
        "double": T.DoubleType(),
        "timestamp": T.TimestampType(),
    }
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(T.StructField(name, kinds[kind], True))
    return T.StructType(out)


FACEBOOK_SCHEMA = _fields(
    "date date, campaign_id string, campaign_name string, ad_set_id string, ad_set_name string,"
    " impressions bigint, clicks bigint, spend double, conversions bigint, video_views bigint,"
    " engagement_rate double, reach bigint, frequency double, exported_at timestamp"
)

GOOGLE_SCHEMA = _fields(
    "date date, campaign_id string, campaign_name string, ad_group_id string, ad_group_name string,"
    " impressions bigint, clicks bigint, cost double, conversions bigint, conversion_value double,"
    " ctr double, avg_cpc double, quality_score bigint, search_impression_share double,"
    " exported_at timestamp"
)

TIKTOK_SCHEMA = _fields(
    "date date, campaign_id string, campaign_name string, adgroup_id string, adgroup_name string,"
    " impressions bigint, clicks bigint, cost double, conversions bigint, video_views bigint,"
    " video_watch_25 bigint, video_watch_50 bigint, video_watch_75 bigint, video_watch_100 bigint,"
    " likes bigint, shares bigint, comments bigint, exported_at timestamp"
)

# The mart: one row per valid export row, common names, recomputed ratios.
MART_SCHEMA = _fields(
    "date date, platform string, campaign_id string, campaign_name string, ad_group_id string,"
    " ad_group_name string, impressions bigint, clicks bigint, spend double, conversions bigint,"
    " ctr double, cpc double, cpa double, cvr double, video_views bigint, engagement_rate double,"
    " reach bigint, frequency double, conversion_value double, quality_score bigint,"
    " search_impression_share double, video_watch_25 bigint, video_watch_50 bigint,"
    " video_watch_75 bigint, video_watch_100 bigint, likes bigint, shares bigint, comments bigint"
)
MART_COLUMNS = tuple(f.name for f in MART_SCHEMA.fields)

# The merged ("current") mart keeps the export time that decided each row.
CURRENT_MART_SCHEMA = T.StructType(
    MART_SCHEMA.fields + [T.StructField("exported_at", T.TimestampType(), True)]
)
CURRENT_MART_COLUMNS = tuple(f.name for f in CURRENT_MART_SCHEMA.fields)

# Grain of the merged mart: one row per ad group and day.
MART_KEY = ("platform", "date", "campaign_id", "ad_group_id")

# Columns that only some platforms report; the others carry NULL.
PLATFORM_ONLY = MART_COLUMNS[14:]


@dataclass(frozen=True)
class ExportLayout:
    """How one platform's export maps onto the mart."""

    platform: str
    schema: T.StructType
    renames: dict  # export column -> mart column

    @property
    def columns(self) -> tuple:
        return tuple(f.name for f in self.schema.fields)

    @property
    def required(self) -> tuple:
        """The first nine export columns must be filled for a row to load."""
        return self.columns[:9]

    def mart_name(self, column: str) -> str:
        return self.renames.get(column, column)

    def export_name(self, mart_column: str) -> str | None:
        for src, dst in self.renames.items():
            if dst == mart_column:
                return src
        return mart_column if mart_column in self.columns else None

    @property
    def ad_group_id(self) -> str:
        return self.export_name("ad_group_id")

    @property
    def spend(self) -> str:
        return self.export_name("spend")


LAYOUTS = {
    "facebook": ExportLayout(
        "facebook", FACEBOOK_SCHEMA, {"ad_set_id": "ad_group_id", "ad_set_name": "ad_group_name"}
    ),
    "google": ExportLayout("google", GOOGLE_SCHEMA, {"cost": "spend"}),
    "tiktok": ExportLayout(
        "tiktok",
        TIKTOK_SCHEMA,
        {"adgroup_id": "ad_group_id", "adgroup_name": "ad_group_name", "cost": "spend"},
    ),
}

# Parameter tables.
CPA_TARGETS_SCHEMA = _fields("platform string, campaign_name string, target_cpa double")
REALLOCATION_SCENARIOS_SCHEMA = _fields(
    "scenario_id string, source_platform string, target_platform string, target_campaign string,"
    " shift_fraction double, cpa_degradation double"
)
BUDGETS_SCHEMA = _fields("budget_id bigint, platform string, campaign_id string, week_start date, budget double")
SCALE_SCENARIOS_SCHEMA = _fields("scenario_id string, scale_factor double")
