WITH panel AS {{typed_history}}
SELECT * FROM {{panel_regression_lines}}
