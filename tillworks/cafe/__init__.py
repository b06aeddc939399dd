"""The cafe chain: raw daily reports and menus, the warehouse built from them, and its analytical reports."""
