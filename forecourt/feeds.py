"""Source metadata and file name patterns for the two price feeds."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


@dataclass(frozen=True)
class Feed:
    name: str
    kind: str
    base_url: str
    file_glob: str

    def owns(self, file_name: Column) -> Column:
        """Check whether a file name matches this feed's glob (case-sensitive)."""
        pattern = "[^/]*".join(re.escape(part) for part in self.file_glob.split("*"))
        return file_name.rlike(rf"\A{pattern}\z")


# The base URLs are the public endpoints of the Spanish ministry's station price service and
# the European Commission's weekly oil bulletin.
STATIONS_FEED = Feed(
    name="fuel_es",
    kind="api",
    base_url=(
        "https://sedeaplicaciones.minetur.gob.es/"
        "ServiciosRESTCarburantes/PreciosCarburantes/EstacionesTerrestres/"
    ),
    file_glob="fuel_es*.json.gz",
)
BULLETIN_FEED = Feed(
    name="eu_bulletin",
    kind="html",
    base_url="https://energy.ec.europa.eu/data-and-analysis/weekly-oil-bulletin_en",
    file_glob="eu_bulletin_history*.xlsx",
)

# Order matters: each day's files are recorded in the run journal in this order.
FEEDS = (STATIONS_FEED, BULLETIN_FEED)


def get_source_name(file_name: Column) -> Column:
    """Return the name of the feed matching a file name, or null if none matches."""
    return coalesce(*(when(feed.owns(file_name), feed.name) for feed in FEEDS))
