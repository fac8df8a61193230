"""A/A/B experiment in a grocery app: funnels, group assignment audit and significance tests."""
