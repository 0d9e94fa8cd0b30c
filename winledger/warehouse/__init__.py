"""Staging views and marts that transform raw payroll and statistics into cost-per-WAR metrics."""

from winledger.warehouse.catalog import MARTS, STAGING_VIEWS, TABLE_NAMES, Warehouse

__all__ = ["MARTS", "STAGING_VIEWS", "TABLE_NAMES", "Warehouse"]
