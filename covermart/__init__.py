"""Analytics for life insurance sold online: customers, sales value and follow-on purchases."""

from covermart.sources.book import Book
from covermart.storage.database import Database

__all__ = ["Book", "Database"]
