"""Batch jobs that read inputs, chain the operators and publish tables to a result folder."""

from shelfcast.operators.segments import Segment

# Default segment for the workflow and report jobs.
FEATURED_SEGMENT = Segment(
    city="Velmorra",
    store_type="D",
    category="STAPLES",
    date_from="2017-01-01",
    date_to="2017-08-15",
)
