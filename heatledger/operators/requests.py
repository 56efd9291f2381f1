"""Definition and validation of the protocol request form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heatledger.operators.parameters import Parameter, validate_forms
from heatledger.sources.tables import Tables

FORM_VERSION = "1.0"

# Request form fields. The last four describe the thermal camera and default to the one in regular use.
PROTOCOL_PARAMETERS = (
    Parameter("plant_name", "string", required=True),
    Parameter("period_start", "date", required=True),
    Parameter("period_end", "date", required=True),
    Parameter("protocol_number", "string", required=True),
    Parameter("include_developing", "boolean", default="false"),
    Parameter("debug", "boolean", default="false"),
    Parameter("thermal_device_type", "string", default="FLIR E6 Рег.№ 79822-20"),
    Parameter("thermal_device_serial", "string", default="639095800"),
    Parameter(
        "thermal_device_certificate", "string", default="С-АКЗ/04-12-2025/486553148"
    ),
    Parameter("thermal_device_certificate_valid_until", "date", default="2026-12-03"),
)


def get_selectable_plants(tables: Tables) -> DataFrame:
    """Return ``name`` and ``id`` of plants where ``is_deleted`` is explicitly false. Names may be duplicated or null."""
    return tables["plant"].filter(~col("is_deleted")).select("name", "id")


def validate_requests(tables: Tables) -> DataFrame:
    """Deduplicate and validate requests, returning their raw values and the columns added by ``validate_forms``."""
    forms = tables["report_request"].dropDuplicates(["report_id"])
    return validate_forms(
        forms, PROTOCOL_PARAMETERS, {"plant_name": get_selectable_plants(tables)}
    )


def accepted(validated_requests: DataFrame) -> DataFrame:
    """Return the accepted requests with ``report_id``, ``requested_at`` and the typed parameters."""
    return validated_requests.filter("accepted").select(
        "report_id", "requested_at", "typed.*"
    )


def rejected(validated_requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw values and the validation errors in ``problems``."""
    return validated_requests.filter(~col("accepted")).drop("typed", "accepted")


def get_accepted_requests(tables: Tables) -> DataFrame:
    """Validate the request table and return the accepted requests."""
    return accepted(validate_requests(tables))
