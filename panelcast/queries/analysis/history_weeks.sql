-- The weekly summary of the history.
WITH panel AS {{typed_history}}
SELECT * FROM {{panel_weeks}}
