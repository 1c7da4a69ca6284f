"""Jobs that apply corrections to stored sales and keep downstream tables in sync."""
