"""Yield reports and root-cause analysis of yield loss by tool and process condition."""
