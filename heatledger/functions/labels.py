"""Labels for displaying and grouping equipment and photos."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

# Path separator used by the equipment register, and the keyword that identifies a motor type.
PATH_SEPARATOR = " > "
MOTOR_KEYWORD = "двигатель"

# Photo types shown in a protocol (in display order), the file name marker for the camera's companion
# images, and the extension of stored photo files.
PHOTO_KINDS = ("VISUAL", "THERMAL")
COMPANION_IMAGE_MARKER = "CCD"
PHOTO_EXTENSION = ".jpg"


def full_equipment_name() -> Column:
    """Concatenate the facility name and equipment path, returning null if either is null."""
    return concat("facility_name", lit(PATH_SEPARATOR), "equipment_path")


def display_name(full_name: Column) -> Column:
    """Format a full equipment name with one path level per line."""
    return replace(full_name, lit(PATH_SEPARATOR), lit("<br>"))


def folder_name() -> Column:
    """Return the dash-separated path, with the equipment name removed wherever it follows a separator."""
    folder_path = replace("equipment_path", concat(lit(PATH_SEPARATOR), "name"))
    return replace(folder_path, lit(" >"), lit(" -"))


def equipment_kind() -> Column:
    """Classify equipment as ``MOTOR`` or ``PANEL``. Matching is case-sensitive; unknown types default to ``PANEL``."""
    return when(col("equipment_type_name").contains(MOTOR_KEYWORD), "MOTOR").otherwise(
        "PANEL"
    )


def photo_file_name() -> Column:
    """Build a photo's stored file name from ``image_id``."""
    return concat(col("image_id").cast("string"), lit(PHOTO_EXTENSION))


def is_companion_image() -> Column:
    """Check whether the image was captured alongside a thermogram; null if the file name is null."""
    return col("original_file_name").contains(COMPANION_IMAGE_MARKER)


def is_gallery_photo() -> Column:
    """Return true for images shown in galleries, and false or null otherwise."""
    return col("image_type").isin(*PHOTO_KINDS) & ~is_companion_image()


def normalise_name(name: Column | str) -> Column:
    """Lowercase a free-text name, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(name), r"[ \xA0\t\r\n]+", " "))
