"""The telecom data model: tables, views, cleaning rules and feature definitions."""
