WITH texts AS (
    SELECT
        file_id, record_no,
        coalesce(under['OrderID'], under['Order ID'])[1] AS id,
        coalesce(under['CustomerID'], under['Customer ID'])[1] AS customer,
        coalesce(under['EmployeeID'], under['Employee ID'])[1] AS employee,
        coalesce(under['OrderDate'], under['Order Date'])[1] AS moment,
        coalesce(under['Freight'], under['Shipping Fee'], ['0'])[1] AS freight,
        coalesce(under['Status'], under['OrderStatus'], under['Status Name'], ['Unknown'])[1] AS order_status
    FROM delivered_records WHERE source_system = 'B' AND table_name = 'Orders'
)
SELECT
    file_id, record_no, read_id(id) AS order_id, read_id(customer) AS customer_id, read_id(employee) AS employee_id,
    read_moment(moment) AS order_date, read_number(freight) AS freight_cost,
    if(freight_cost >= 500, 0.1, 0)::DOUBLE AS tax_rate, order_status
FROM texts
