"""Validated changes to the feed and the stored tables, with their outcomes and audit entries.

Like the operators, these are DataFrame transformations. They never mutate their input and instead
return the state of the table after the change.
"""
