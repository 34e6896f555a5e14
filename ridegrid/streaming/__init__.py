"""Tables updated incrementally by Structured Streaming as trips arrive.

Trips can arrive months late, so there is no watermark and late data is never dropped. To keep
this affordable, each table's state is either bounded by the calendar and the zone map, or kept in
the stored table and read only for the months that a batch affects.
"""
